"""Readers and writers: Parquet tables, topic records, landed lines, JDBC."""
