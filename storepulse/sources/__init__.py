"""Readers of the raw exports and master data, and writers of tables and files."""
