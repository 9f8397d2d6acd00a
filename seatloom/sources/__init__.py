"""Readers and writers: workbooks, CSV, code lists, archives and stored tables."""
