"""Structured Streaming versions of the ingest, preparation and monitoring jobs."""
