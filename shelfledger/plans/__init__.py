"""Idempotent batch jobs that publish or maintain stored tables."""
