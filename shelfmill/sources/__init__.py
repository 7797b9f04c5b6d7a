"""Readers for the input tables and crawler output files."""
