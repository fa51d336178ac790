SELECT * EXCLUDE (received_at) FROM ${topic_line_items}
