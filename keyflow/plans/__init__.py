"""Pipelines: word counts, colour preferences, balances, enrichment and log jobs."""
