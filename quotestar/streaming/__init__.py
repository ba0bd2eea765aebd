"""Structured Streaming over landed bar files: staging, alerts, counts, de-duplication, a quote board."""
