"""keyflow: analytics on keyed event streams with PySpark.

The library turns raw captures of keyed topics (offset, partition, record
timestamp, payload) into the results that stream-processing applications
maintain: enriched leaderboards, per-minute vital-sign counts and alerts,
device twins with expiry, entity sentiment rows and flattened change
records.  Every job is a plain ``DataFrame -> DataFrame`` function, so the
same code runs over a replayed log in batch and, where state allows, over a
Structured Streaming source.

Sub-packages:

* ``sources``   -- topic readers, JSON/Avro codecs, keyed text lines,
  incremental table pulls and search-index documents.
* ``operators`` -- reusable relational building blocks: chunked prefix
  scans, as-of joins, changelog tables, top-k, interval joins, event-time
  windows and device state.
* ``functions`` -- column expressions: text cleaning, tokenising,
  translation, sentiment scorers and time parsing.
* ``plans``     -- the end-to-end jobs and the queries served from their
  results.
* ``streaming`` -- the continuous, checkpointed forms of the jobs.
"""

__version__ = "0.1.0"
