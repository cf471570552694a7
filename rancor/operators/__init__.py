"""Relational operators over comment DataFrames; each returns a lazy DataFrame."""
