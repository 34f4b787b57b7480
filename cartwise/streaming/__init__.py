"""Streaming ingestion of the purchase feed and the tables it keeps current."""
