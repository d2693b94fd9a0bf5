"""Readers and writers for input tables, credit list files and stored results."""
