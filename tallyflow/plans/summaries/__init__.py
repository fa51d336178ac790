"""The consumer's summaries and totals as batch jobs."""
