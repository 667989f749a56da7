"""Readers: stored tables, landed API responses, calendar files, topics."""
