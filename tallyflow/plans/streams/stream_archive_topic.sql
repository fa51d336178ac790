SELECT received_at::DATE AS arrival_date, partition_id, count(*) AS message_count,
       count(*) - count(value) AS null_count, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       coalesce(sum(octet_length(value)), 0)::BIGINT AS byte_count, coalesce(sum(crc), 0)::BIGINT AS checksum
FROM (
    -- DuckDB has no CRC-32, so it is worked out bit by bit, each byte's lowest first, with the reflected polynomial.
    SELECT *, CASE WHEN bits IS NOT NULL THEN xor(4294967295, list_reduce(
        list_transform(range(length(bits)), lambda n: ascii(bits[xor(n, 7) + 1])::BIGINT),
        lambda crc, bit: xor(crc >> 1, (xor(crc, bit) & 1) * 3988292384),
        4294967295
    )) END AS crc
    FROM (SELECT *, nullif(value, ''::BLOB)::BITSTRING::VARCHAR AS bits FROM topic_messages)
)
GROUP BY ALL
