"""Readers and writers for input tables, CSV formats and fault-tolerant outputs."""
