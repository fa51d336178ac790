"""Streaming jobs run over archived tables until all available data is processed."""
