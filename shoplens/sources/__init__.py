"""Table schemas, the store reader and write helpers."""
