"""End-to-end jobs: read a folder of landed tables, return result tables."""
