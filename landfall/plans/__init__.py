"""Batch jobs: loads, raw table maintenance, audits, models and the sales mart."""
