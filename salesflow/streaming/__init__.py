"""Structured Streaming forms of the ingest: continuous publish and running month counts."""
