"""Transaction ingestion: publish the feed and land messages as typed, flattened or deduplicated tables."""
