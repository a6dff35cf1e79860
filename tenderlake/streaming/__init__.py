"""Structured Streaming jobs over the daily deliveries.

Each job takes a message stream and a warehouse, and returns the started query. It processes
all available data and stops, unless ``every`` sets a trigger interval to keep it running.
A restarted job resumes from its checkpoint in the warehouse.
"""
