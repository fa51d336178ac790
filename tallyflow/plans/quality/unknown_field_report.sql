SELECT found_in, field_name, count(DISTINCT (partition_id, log_offset)) AS message_count,
       min(received_at) AS first_seen_at, max(received_at) AS last_seen_at
FROM (SELECT *, unnest(json_keys(object)) AS field_name FROM ${json_objects})
ANTI JOIN ${declared_fields} USING (found_in, field_name)
GROUP BY ALL
