"""logweave: keyed-event analytics on Spark DataFrames and Structured Streaming.

The package turns keyed logs (review feeds, transaction logs, changelogs,
social post feeds, issue-tracker pages and schema-tagged payloads) into
tables: running and windowed aggregates, point-in-time enrichment,
deduplication and expiry, schema validation and evolution, and idempotent
keyed sinks.

Layout:

* ``functions``  -- column expressions (hash routing, tokenising, time parsing,
  JSON access, rating buckets).  Everything stays inside Spark's JVM.
* ``sources``    -- readers for landed tables, log records and text folders.
* ``operators``  -- ``DataFrame -> DataFrame`` building blocks.
* ``plans``      -- complete jobs over a folder of tables, one function per job.
* ``streaming``  -- Structured Streaming forms with checkpointed, idempotent sinks.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
