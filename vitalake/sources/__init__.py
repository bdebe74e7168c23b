"""Readers for stored tables, code catalogs, raw delimited files and zip archives."""
