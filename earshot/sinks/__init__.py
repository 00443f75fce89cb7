"""Sinks for output tables, stored catalogues and archives, and persistent streaming state."""
