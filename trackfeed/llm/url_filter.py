"""URL allowlist and blocklist filtering using a trie of reversed host labels and path segments."""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackfeed.llm.arrays import Batches, iter_rows
from trackfeed.llm.corpus import stored
from trackfeed.llm.exact_dedup import ascii_lower

ALLOW, BLOCK = "allow", "block"
MAX_RULE_BYTES = 32 * 2**20

_VERDICT_SCHEMA = "page_id long, host string, path string, rule string, verdict string"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Sentinel trie keys that cannot collide with a label or segment. _PATHS links a host to its paths,
# and _ENDINGS links a path to the rules that end in its next segment.
_PATHS, _ENDINGS = 0, 1


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, matching the prefix ``path``."""

    verdict: str
    host: str
    path: str = ""


def classify_urls(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    default: str = ALLOW,
    max_rule_bytes: int = MAX_RULE_BYTES,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matching ``rule`` and ``verdict`` per ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased. The path
    runs from there to ``?`` or ``#``. Matching rules take precedence by longest host, then longest
    path, then block over allow. If no rule matches, ``rule`` is null and the verdict is
    ``default``.

    Rows are classified independently, so null and duplicate ids pass through. Other columns are
    ignored. A null URL, or one without ``://``, has an empty host and path. Long URLs are not
    truncated, and empty input gives an empty result.

    Each broadcast trie holds at most ``max_rule_bytes`` of rules. Larger rule sets take one pass
    over the URLs per trie, with the same result. A single rule over the limit raises ``ValueError``.
    """
    rules = list(rules)
    if not {default, *(rule.verdict for rule in rules)} <= {ALLOW, BLOCK}:
        raise ValueError(f"a verdict must be {ALLOW!r} or {BLOCK!r}")
    rule_chunks = _chunk_rules_by_priority(rules, max_rule_bytes)
    url = F.make_valid_utf8(F.coalesce(F.col("url").cast("string"), F.lit("")))
    classified = pages.select(
        F.col("page_id").cast("long"),
        ascii_lower(F.regexp_extract(url, _HOST_AND_PATH, 1)).alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
        F.lit(None).cast("string").alias("rule"),
        F.lit(default).alias("verdict"),
    )
    for chunk in rule_chunks:
        trie = pages.sparkSession.sparkContext.broadcast(build_trie(chunk))
        classified = classified.mapInArrow(
            partial(_apply_rules, trie=trie), _VERDICT_SCHEMA
        )
        if chunk is not rule_chunks[-1]:
            classified = stored(classified)
            trie.unpersist()
    return classified


def _chunk_rules_by_priority(
    rules: list[UrlRule], max_bytes: int
) -> list[list[UrlRule]]:
    """Split rules into size-limited chunks, ordered so later matches override earlier ones."""
    chunks, remaining_bytes = [[]], max_bytes
    for rule in sorted(
        rules, key=lambda r: (len(r.host), len(r.path), r.verdict == BLOCK)
    ):
        size = len(f"{rule.host}{rule.path}".encode())
        if size > max_bytes:
            raise ValueError(
                f"a rule takes more than {max_bytes} bytes, too many to broadcast"
            )
        if size > remaining_bytes:
            chunks.append([])
            remaining_bytes = max_bytes
        chunks[-1].append(rule)
        remaining_bytes -= size
    return chunks


def build_trie(rules: Iterable[UrlRule]) -> dict:
    """Build a nested-dict trie keyed by host labels (top-level domain first), then path segments."""
    root: dict = {}
    for verdict, host, path in sorted(rules, key=lambda rule: rule.verdict == BLOCK):
        host = host.encode().lower().decode()
        *segments, last_segment = path.split("/")
        node = root
        for key in (
            *reversed(host.split(".")),
            _PATHS,
            *segments,
            _ENDINGS,
            len(last_segment),
        ):
            node = node.setdefault(key, {})
        node[last_segment] = (host + path, verdict)
    return root


def longest_match(trie: dict, host: str, path: str) -> tuple[str, str] | None:
    """Return the best-matching rule's name and verdict, in time independent of the rule count."""
    match, node = None, trie
    for label in reversed(host.split(".")):
        if (node := node.get(label)) is None:
            break
        if _PATHS in node:
            match = _longest_path_match(node[_PATHS], path) or match
    return match


def _longest_path_match(node: dict, path: str) -> tuple[str, str] | None:
    """Find the longest path match. Final rule segments are indexed by length to match as prefixes."""
    match = None
    for segment in path.split("/"):
        for length, rules_by_prefix in sorted(node.get(_ENDINGS, {}).items()):
            match = rules_by_prefix.get(segment[:length], match)
        if (node := node.get(segment)) is None:
            break
    return match


def _apply_rules(batches: Batches, trie: Broadcast) -> Batches:
    """Overwrite the rule and verdict of each URL that matches a rule in the trie."""
    for batch in batches:
        rows = iter_rows([batch.select(["host", "path", "rule", "verdict"])])
        matches = [
            longest_match(trie.value, host, path) or prev_match
            for host, path, *prev_match in rows
        ]
        batch = batch.select(["page_id", "host", "path"])
        for index, name in enumerate(("rule", "verdict")):
            batch = batch.append_column(
                name, pa.array([m[index] for m in matches], pa.string())
            )
        yield batch
