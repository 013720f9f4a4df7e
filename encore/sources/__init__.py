"""Readers of the raw logs and writers of layers, marts and CSV exports."""
