"""Readers and writers: Parquet tables, JSON logs, dictionaries, documents, cells."""
