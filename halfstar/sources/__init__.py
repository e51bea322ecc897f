"""Data sources with explicit schemas: the text archive and the live site's Parquet tables."""
