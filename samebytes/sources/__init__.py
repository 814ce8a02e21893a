"""Readers and writers for the file store and the three channels."""
