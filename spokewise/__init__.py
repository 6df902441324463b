"""spokewise: turn landed bike-share trip files into one analysis-ready table with Spark.

The package is a set of ``DataFrame -> DataFrame`` operators:

* ``sources``    discovery pages, the landing folder, CSV lines, archives and the CSV writer
* ``functions``  column expressions (CSV splitting, header names, timestamps, date parts, geo)
* ``operators``  conforming, stations, holidays, data quality, metrics, graphs and models
* ``plans``      the enrichment chain and the incremental ingest job
* ``streaming``  Structured Streaming versions of enrichment and hourly departures
* ``catalog``    one ``(spark, data_dir) -> DataFrame`` job per named query
"""

__version__ = "0.1.0"
