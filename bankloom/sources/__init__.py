"""Data sources and sinks: file systems, databases, the provider and the warehouse."""
