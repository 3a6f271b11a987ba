"""Command-line interface for running jobs by name, with options for tables, paths and dates."""
