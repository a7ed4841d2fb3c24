"""Real-time ingestion of order forms from the verticals."""
