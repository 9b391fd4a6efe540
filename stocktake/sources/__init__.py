"""Readers for the catalog tables, the user's inventory query and remote warehouses."""
