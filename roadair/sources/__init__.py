"""Readers and writers: the given tables, the landing folder of JSON files, and layer tables."""
