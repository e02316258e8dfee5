"""Readers and writers: typed extracts, workbooks and stored objects."""
