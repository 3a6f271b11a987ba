"""Parsing and validation rules for each feed."""
