"""quarry: batch and streaming analytics jobs on Apache Spark.

The package is organised by layer:

* ``quarry.sources``   -- table schemas and readers (explicit schemas, no inference).
* ``quarry.functions`` -- reusable column expressions (money, text, JSON, time, URLs).
* ``quarry.operators`` -- DataFrame-to-DataFrame building blocks (deduplication,
  sessionisation, as-of joins, top-k, graph and similarity operators, ...).
* ``quarry.plans``     -- the named analytics jobs that bind operators to tables.
* ``quarry.streaming`` -- Structured Streaming versions of the event jobs.
"""

__version__ = "0.1.0"
