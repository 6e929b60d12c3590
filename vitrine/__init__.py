"""vitrine: a sales warehouse for small businesses, built as Spark DataFrame jobs.

Subpackages:

* ``functions``  column expressions that standardise delivered text;
* ``operators``  DataFrame operators (cleaning, keys, star schema, marts,
  quality checks, profiling, analyses);
* ``sources``    readers and writers (landing tables, CSV, paged JSON API,
  Parquet, JDBC, reports);
* ``plans``      composed jobs (star build, warehouse loads, the loading job,
  incremental loading) and the ``(spark, data_dir)`` job functions;
* ``streaming``  the sales stream.
"""
