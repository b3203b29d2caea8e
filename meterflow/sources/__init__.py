"""Readers for landed tables and raw files, each with a declared schema."""
