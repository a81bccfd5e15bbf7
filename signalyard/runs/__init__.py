"""Runs of orchestrations, data flows, notebooks, Spark jobs and semantic model refreshes."""
