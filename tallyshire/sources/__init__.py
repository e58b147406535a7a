"""Readers for input tables and landing files, and writers for job output."""
