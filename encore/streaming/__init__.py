"""Structured Streaming jobs that keep the curated layers current as the raw log arrives."""
