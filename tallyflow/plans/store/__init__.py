"""Maintenance and audit jobs for the keyed transactions table."""
