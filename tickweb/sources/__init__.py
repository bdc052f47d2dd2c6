"""Readers and writers: landed tables, text, delimited, JSON, JDBC, encoded pages and message files."""
