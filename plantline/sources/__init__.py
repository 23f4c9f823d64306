"""Readers and writers: stored tables, broker messages, whole documents and sinks."""
