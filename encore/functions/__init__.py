"""Reusable column expressions and exact distributed statistics."""
