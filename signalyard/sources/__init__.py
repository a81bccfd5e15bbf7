"""Readers for collector output: raw tables, list pages, detail responses and report files."""
