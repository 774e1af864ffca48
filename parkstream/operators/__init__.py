"""DataFrame -> DataFrame operators: reports, extraction, ingest, analytics, places,
profiles, messages and the question pipeline."""
