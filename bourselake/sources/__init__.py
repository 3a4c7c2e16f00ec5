"""Readers that load stored tables, responses, pages, files and databases into DataFrames."""
