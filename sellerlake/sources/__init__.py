"""Readers of landed tables and raw JSON pages."""
