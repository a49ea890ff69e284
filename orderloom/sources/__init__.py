"""Data sources and storage: CSV directories, Parquet feeds and persisted tables."""
