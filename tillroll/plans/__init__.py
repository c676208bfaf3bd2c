"""Batch plans: staging, marts, the star schema, dashboard answers, quality and forecasts."""
