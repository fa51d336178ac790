-- Every message with the JSON object that its value starts with, or null. DuckDB finds the first of a repeated
-- name, so the fields are reversed. Single quotes and names repeated deeper down are left to the decoder's own tests.
SELECT * EXCLUDE (text),
       CASE WHEN json_valid(text) THEN concat('{', array_to_string(list_reverse(list_transform(
           list_zip(json_keys(text), json_extract(text, '$.*')), lambda field: concat(to_json(field[1]), ':', field[2])
       )), ','), '}')::JSON END AS object
FROM (
    SELECT partition_id, log_offset, received_at, value,
           regexp_extract(decode(value, 'replace'), '(?s)^\s*(\{.*\})', 1) AS text
    FROM topic_messages
)
