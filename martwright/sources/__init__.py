"""Readers and writers for input tables, CSV, SQLite, JDBC, scratch storage and the warehouse."""
