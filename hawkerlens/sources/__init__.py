"""Readers and writers: landed tables, crawl files, feeds, stored tables and reports."""
