"""Readers for tables and delimited text, and writers whose output an interrupted run cannot corrupt."""
