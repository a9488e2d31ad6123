"""Schema definitions for provider documents, raw input tables and warehouse tables."""
