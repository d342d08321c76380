"""Readers and normalisers for the landed tables, and the message sinks."""
