SELECT date_trunc('minute', m.received_at) AS window_start,
       date_trunc('minute', m.received_at) + INTERVAL 1 MINUTE AS window_end,
       count(*) AS message_count, coalesce(sum(octet_length(value)), 0)::BIGINT AS byte_count,
       count(*) - count(paid) AS unreadable_count, sum(paid) AS total_amount, avg(paid) AS avg_amount
FROM topic_messages m
LEFT JOIN (SELECT *, if(NOT isnan(amount), amount, 0) AS paid FROM ${decode_messages}) USING (partition_id, log_offset)
GROUP BY ALL
