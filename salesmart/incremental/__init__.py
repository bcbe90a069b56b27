"""Incremental table updates that avoid a full refresh, and product history tracking."""
