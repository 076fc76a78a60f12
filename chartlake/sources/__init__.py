"""Readers and writers for the catalogue's tables and files."""
