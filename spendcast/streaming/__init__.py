"""Restartable incremental jobs on Structured Streaming: feeds, running totals, scoring, retraining."""
