"""Readers and writers: topics, stored tables, JSON lines and result sinks."""
