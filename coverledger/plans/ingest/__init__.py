"""Ingestion and export jobs: CSV uploads, lookup updates and table exports."""
