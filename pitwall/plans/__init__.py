"""Jobs: silver ingest, gold refresh, reports, backfill and table-history demos."""
