"""Readers and writers for table directories, text, CSV, JSON, raw pages and the catalog."""
