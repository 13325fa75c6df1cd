"""Readers and writers: tables, the mail archive, settings files, report sinks."""
