"""Readers: Parquet table folders, folders of XLSX workbooks, JDBC queries."""
