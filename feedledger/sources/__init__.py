"""Data sources: stored tables, the list of files due, downloads and landed files."""
