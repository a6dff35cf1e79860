"""Ad hoc queries over the three marts, in SQL or natural language (Portuguese)."""
