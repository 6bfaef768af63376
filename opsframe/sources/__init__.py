"""Readers and writers: stored tables, delimited and log files, JDBC, catalog tables."""
