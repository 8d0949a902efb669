"""Job plans: the warehouse models, reports, ingest, upserts and data checks."""
