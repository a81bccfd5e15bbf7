"""Lineage graph of upstream and downstream item dependencies."""
