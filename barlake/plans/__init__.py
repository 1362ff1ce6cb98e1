"""Composite jobs: the scheduled batch, backfills, replays and loads."""
