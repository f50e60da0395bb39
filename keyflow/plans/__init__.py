"""End-to-end jobs and the queries served from their results.

Each public function named after a query takes ``(spark, folder)``, where
``folder`` holds the topic captures as ``<table>.parquet``, and returns a
DataFrame.  The DataFrame-level building blocks they compose are public too,
so the same logic runs over other sources.
"""
