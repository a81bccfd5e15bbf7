"""Inventory of workspace items."""
