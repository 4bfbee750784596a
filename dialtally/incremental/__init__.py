"""Persisted tables that are updated incrementally, without a full recompute."""
