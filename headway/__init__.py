"""headway: transit arrival analytics on Spark.

The library turns polled arrival-prediction feeds into a message topic, lands the
messages in a replayable raw ("bronze") table, curates them into a four-column
"gold" table, and computes the reports a live dashboard shows: headline figures,
station rankings, wait histograms, map markers and data-quality profiles.

Every operator is a plain ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so batch jobs and Structured Streaming queries share the same code
and Catalyst plans the work.  Subpackages:

* ``functions``  column expressions (units, bands, labels, JSON classification, stamps)
* ``operators``  DataFrame operators (messages, records, feed, geo, metrics, layers)
* ``sources``    readers and writers (tables, JSON files, the message topic)
* ``streaming``  checkpointed streaming jobs (landing, gold refresh, live figures)
* ``plans``      ready-made jobs over a folder of tables, one per report or stage
"""

__version__ = "0.1.0"
