SELECT * EXCLUDE (last_arrival) FROM ${summaries_with_last_arrival}
