"""Readers and writers for tables, text dumps and result directories."""
