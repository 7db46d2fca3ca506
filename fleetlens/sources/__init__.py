"""Readers and writers: fleet tables with explicit schemas, text formats and example records."""
