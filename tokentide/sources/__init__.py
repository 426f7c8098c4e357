"""Explicit schemas, readers for input tables and files, and output table storage."""
