"""Readers and writers: stored tables, landed message streams and sinks."""
