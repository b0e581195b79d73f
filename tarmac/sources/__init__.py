"""Readers, writers and schema contracts for flight files and lookup tables."""
