WITH quarantine AS MATERIALIZED (
    SELECT partition_id, log_offset, received_at, reason, value, decode(value, 'replace') AS text,
           coalesce(json_array_length(CASE WHEN json_valid(text) THEN text END) = 1, false) AS unwrapped
    FROM ${quarantine_bad_messages}
), read_again AS (
    WITH topic_messages AS (
        SELECT * EXCLUDE (text) REPLACE (if(unwrapped, encode(regexp_replace(text, '^\s*\[', '')), value) AS value)
        FROM quarantine
    )
    SELECT decoded.*, list_filter(
        list_zip(
            [lower(regexp_replace(name, '[[:space:][:punct:]]', '', 'g')) FOR name IN json_keys(object)],
            json_extract_string(object, '$.*')
        ),
        lambda field: field[2] IS NOT NULL
    ) AS fields
    FROM ${decode_messages} decoded JOIN ${message_objects} USING (partition_id, log_offset)
), repaired AS (
    SELECT read_again.*, reason, unwrapped,
           coalesce(transaction_id, [field[2] FOR field IN fields IF field[1] = 'transactionid'][1]) AS given_id,
           coalesce(transaction_type, [field[2] FOR field IN fields IF field[1] = 'transactiontype'][1]) AS given_type,
           regexp_replace(given_id, '[[:space:]{}-]', '', 'g') AS digits,
           concat_ws('-', digits[1:8], digits[9:12], digits[13:16], digits[17:20], digits[21:32]) AS standard_id
    FROM read_again JOIN quarantine USING (partition_id, log_offset)
)
SELECT * EXCLUDE (fields, unwrapped, given_id, given_type, digits, standard_id)
         REPLACE (standard_id AS transaction_id, given_type AS transaction_type),
       concat_ws(
           ',',
           CASE WHEN unwrapped THEN 'unwrapped' END,
           CASE WHEN repaired.transaction_id IS NULL OR repaired.transaction_type IS NULL THEN 'renamed' END,
           CASE WHEN standard_id <> given_id THEN 'reformatted' END
       ) AS repairs
FROM repaired
WHERE given_type IS NOT NULL AND len(transaction_items) > 0
  AND regexp_full_match(given_id, '[[:space:]{]*[[:xdigit:]]{8}(-?[[:xdigit:]]{4}){3}-?[[:xdigit:]]{12}[[:space:]}]*')
