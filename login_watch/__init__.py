"""Unknown-IP login detection on Spark.

The library reads login attempts and known-IP registrations (as decoded tables, as raw
message captures, or as streams), raises one alert the first time a user logs in from an
address that user has never used, and remembers the pair from then on. The same rules run
as a batch backfill, as an incremental job against a stored pair table, and as a
checkpointed Structured Streaming query.

Subpackages:

- ``functions``: column expressions shared by every job (pair key, eligibility, message
  encoding and decoding, IP-list array expressions).
- ``sources``: readers for the stored tables and the raw message capture.
- ``operators``: DataFrame-to-DataFrame building blocks and reports.
- ``plans``: whole batch jobs with their sinks (backfill, incremental run, wire job).
- ``streaming``: Structured Streaming jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
