"""Streaming load of new archive files."""
