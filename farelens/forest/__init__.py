"""Isolation forest training, scoring, explanation and comparison on Spark."""
