"""Readers and writers for input tables, text files, workbooks, databases and job output."""
