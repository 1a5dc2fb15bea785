"""Readers and writers: stored tables, raw text logs, the text report."""
