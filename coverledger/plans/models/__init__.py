"""Lightweight, deterministic statistical models fitted with aggregations."""
