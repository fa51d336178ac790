"""Account statements and behavior analysis, built from the keyed table."""
