"""Whole jobs: the daily report, its messages, the outbox and backfills."""
