"""DataFrame operators over traffic lines and records."""
