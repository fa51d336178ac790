-- Every JSON object that can hold declared fields, with its message and its kind.
WITH messages AS (SELECT * EXCLUDE (value) FROM ${message_objects})
SELECT * FROM (
    SELECT 'document' AS found_in, * FROM messages
    UNION ALL
    SELECT 'shipping_info', * REPLACE (object -> 'shipping_info' AS object) FROM messages
    UNION ALL
    SELECT 'transaction_items', * REPLACE (unnest(json_extract(object, '$.transaction_items[*]')) AS object)
    FROM messages
)
WHERE json_type(object) = 'OBJECT'
