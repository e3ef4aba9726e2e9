"""Explicit schemas, readers and writers for landed and clean tables."""
