"""Workload states per capacity."""
