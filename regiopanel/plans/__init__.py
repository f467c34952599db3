"""End-to-end plans: the panel, views, request batches, reports, stored-panel jobs and query entry points."""
