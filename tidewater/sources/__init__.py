"""Readers and writers: files, catalog tables and message-bus topics."""
