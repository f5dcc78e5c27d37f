"""Readers: declared-schema tables and parsers for structure and run text files."""
