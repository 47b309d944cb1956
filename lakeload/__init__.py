"""lakeload: turn raw landing files into clean, keyed, queryable tables on Spark.

The package is organised by role:

* ``sources``   – readers and writers: declared-schema JSON/CSV with file lineage,
                  the zipped-CSV data source, the landing-file listing.
* ``functions`` – column expressions (text, paths, times) and the SQL-callable
                  functions (lookup, reverse, URL split table functions).
* ``operators`` – DataFrame -> DataFrame building blocks: enrichment, latest per
                  key, new-file detection, upsert, merge, schema alignment,
                  audits and versioned table storage.
* ``plans``     – the jobs and reports built from those operators, one function
                  per job, each taking ``(spark, tables_dir)``.
* ``streaming`` – Structured Streaming forms of the file loads.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
