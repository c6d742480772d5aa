"""Streaming versions of the jobs over landing folders of usage files."""
