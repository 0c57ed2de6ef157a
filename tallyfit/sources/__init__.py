"""Readers and writers for input tables, text and count files, reports and stored results."""
