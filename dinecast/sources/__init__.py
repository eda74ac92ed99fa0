"""Readers and writers for files and tables on any file system that Spark supports."""
