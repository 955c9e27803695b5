"""Batch jobs that validate and clean deliveries, and load or merge them into current and history tables."""
