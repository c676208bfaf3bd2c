"""Structured Streaming jobs: scheduled and feed-driven upserts, ingestion and streaming aggregates."""
