"""Readers and writers for data lake directories, file formats, databases, API responses and CSV file drops."""
