"""Ingest, archive, serve and audit streams of weather observations with PySpark."""
