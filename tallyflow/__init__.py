"""Batch and streaming analytics on Spark for payment transactions that arrive as JSON messages."""
