"""Notice data sources and table storage."""
