"""Ready-made jobs. Each takes ``(spark, folder)``, reads the input tables of ``folder``
(``permit_rows``, ``extract_files``, ``catalog_tables``, ``catalog_columns``) and
returns a DataFrame over all of their rows."""
