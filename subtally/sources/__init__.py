"""Data sources: input tables, CSV deliveries, databases and SQL text."""
