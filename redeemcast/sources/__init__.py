"""Schemas, readers and writers for CSV logs, prediction files and stored tables."""
