"""Data sources and sinks: drop folders, account rules and stored tables."""
