"""Readers and writers: files, catalog tables, databases, topics and record streams."""
