"""Input schemas, table readers and parsers for raw payloads."""
