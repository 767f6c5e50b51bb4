"""Readers for input files and tables, and the tables that jobs write."""
