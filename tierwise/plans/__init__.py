"""Batch jobs that compose operators to build warehouse tables from source extracts."""
