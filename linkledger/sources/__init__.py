"""Readers and writers.  Every reader applies a declared schema; every writer
targets a folder the caller names."""
