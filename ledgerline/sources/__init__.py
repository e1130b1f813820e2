"""Readers and writers: raw tables, JSON exports, the loan feed, CSV, JDBC, catalog tables."""
