"""Data sources and storage: extracts, files, databases and stored tables."""
