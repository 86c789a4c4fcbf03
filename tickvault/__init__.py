"""tickvault: equity market-data processing on Spark.

Minute bars and intraday trades arrive as JSON messages on two topics. This
package decodes them, archives bars, keeps an append-only trade index, reduces
the archive to per-ticker metrics and technical indicators, and publishes the
results to overwrite, append and keyed-upsert sinks. Every operator is a plain
``DataFrame -> DataFrame`` function built from Spark's own expressions, so the
same code serves batch tables and Structured Streaming inputs.

Layout:

* ``schemas``    record, message and metrics schemas and column orders
* ``functions``  column expressions: time parsing, percentages, JSON codecs
* ``operators``  relational operators: metrics, indicators, selections,
                 profiles, trades, data-quality reports, message shaping
* ``sources``    archive, CSV, table and topic readers
* ``sinks``      archive, index, keyed-store, message and serving-table writers
* ``plans``      batch jobs that chain operators and sinks
* ``streaming``  ingest and live-aggregation streaming jobs

``python -m tickvault`` runs reports, the weekly publish and archive
compaction from the command line.
"""

__version__ = "0.1.0"
