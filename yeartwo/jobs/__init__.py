"""Batch stages that persist their results.

Each module has an entry point, called by the CLI, that takes input and output folders. It also has
a convenience wrapper that reads Parquet extracts, runs in a new folder on shared storage and
returns the stored results.
"""
