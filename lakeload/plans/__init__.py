"""The jobs and reports, one function of (spark, tables_dir) each."""
