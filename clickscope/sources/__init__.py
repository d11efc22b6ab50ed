"""Readers and writers: the click log, uploads, form entries, code dictionaries."""
