"""Data sources and sinks: stored tables, topics, databases and CSV backups."""
