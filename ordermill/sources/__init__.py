"""Data sources and sinks: extracts, databases, text exports and the warehouse."""
