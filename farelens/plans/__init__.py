"""Batch jobs that compose operators into pipelines and write the results to warehouse tables."""
