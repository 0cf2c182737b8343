"""Readers and writers: declared-schema parquet inputs, CSV and GeoJSON."""
