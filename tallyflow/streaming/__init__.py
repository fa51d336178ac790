"""Structured Streaming jobs. Each maintains one output and resumes from its own checkpoint.

As long as micro-batches are in arrival order, results are independent of batch boundaries, restarts
and batch replays.
"""
