"""pitwall: incremental batch analytics for motor-racing feeds on Apache Spark.

Dated drops of raw feed tables are loaded into typed, lineage-stamped silver
tables, upserted by key, joined into presentation (gold) tables and ranked per
season.  Every step is a composable DataFrame operator; I/O sits at the edges.

Subpackages:

* ``sources``   - readers for drops and stored tables, and the table sinks.
* ``functions`` - column expressions (parsing, scoring, name building).
* ``operators`` - generic DataFrame operators: conform, dedupe, upsert,
  row mutation, ranking, table history.
* ``plans``     - the jobs: silver ingest, gold refresh, reports, backfill.
* ``streaming`` - the same jobs driven by Structured Streaming.
"""

__version__ = "0.1.0"
