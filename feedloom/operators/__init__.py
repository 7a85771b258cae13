"""DataFrame operators for every layer: ingest, cleaning, Gold rollups, reports and analytics."""
