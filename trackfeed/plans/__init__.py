"""Batch jobs, composed from the operators, feed rules, readers and writers."""
