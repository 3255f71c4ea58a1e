"""Reference SQL (DuckDB dialect): after all daily merges the table equals the clean transactions."""

from routewatch.plans.enrichment_sql import CLEAN_CTE

UPSERT_PAYMENTS = "WITH " + CLEAN_CTE + "\nSELECT * FROM clean"
