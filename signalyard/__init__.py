"""Ingestion, reporting, alerting and streaming jobs for a data platform's operational telemetry.

Every job is a function that takes a Spark session and the raw table directory; ``signalyard.jobs`` lists them all.
"""
