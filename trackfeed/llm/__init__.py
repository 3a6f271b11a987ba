"""Prepare text corpora for language model training: filtering, deduplication and packing.

All operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and handle edge
cases consistently:

* Null text is treated as empty, and text is always processed in full, regardless of length.
* Rows with a null ID are dropped because they cannot be referenced.
* Rows with the same ID are deduplicated, keeping the lexicographically greatest text.
* Other columns are ignored regardless of name, and empty input produces empty output.
"""
