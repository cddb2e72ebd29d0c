"""Readers for tables and raw text files, and the output tables that jobs write."""
