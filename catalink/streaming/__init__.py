"""Structured Streaming jobs over arriving export lines and crawl rows."""
