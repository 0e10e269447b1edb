"""Readers and writers for input files, topics, staging folders and tables."""
