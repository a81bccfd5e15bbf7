"""Shared utilities for corpus operators: worker setup, byte buffers, file I/O, deduplication and bucket salting."""
