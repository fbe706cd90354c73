"""Data sources: topics, stored tables, CSV results and synthetic plays."""
