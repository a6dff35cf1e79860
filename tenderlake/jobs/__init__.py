"""Batch jobs that modify warehouse tables. Every job is safe to rerun."""
