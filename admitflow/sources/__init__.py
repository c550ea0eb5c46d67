"""Readers and writers for the raw admissions tables."""
