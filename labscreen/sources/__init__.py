"""Readers and writers: xlsx workbooks, Parquet, catalog and database tables, and SQL files."""
