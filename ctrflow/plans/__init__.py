"""Multi-step plans: enrichment, encoding, models and pipelines."""
