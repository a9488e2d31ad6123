"""Jobs that modify stored state. Each job commits atomically and is safe to rerun."""
