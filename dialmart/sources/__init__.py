"""Data sources and sinks: source definitions, conformed feeds and stored tables."""
