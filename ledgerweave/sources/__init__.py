"""Readers for tables and text files, and sinks for job results."""
