"""Batch jobs for full, incremental and backfill warehouse loads."""
