"""Batch jobs over the input tables, one module per subject."""
