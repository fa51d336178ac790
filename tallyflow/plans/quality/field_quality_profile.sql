WITH judged AS (
    SELECT found_in, field_name, object, nullif(json_extract(object, field_name)::VARCHAR, 'null') AS text,
           list_contains(json_keys(object), field_name) AS present,
           regexp_full_match(text, accepts)
               AND (field_name <> 'quantity' OR try_cast(text AS INTEGER) IS NOT NULL) AS fits
    FROM ${declared_fields} LEFT JOIN ${json_objects} USING (found_in)
)
SELECT concat_ws('.', nullif(found_in, 'document'), field_name) AS field_path,
       count(object) AS object_count,
       count(*) FILTER (NOT present) AS missing_count,
       count(*) FILTER (present AND text IS NULL) AS null_count,
       count(text) FILTER (NOT fits) AS wrong_type_count,
       count(text) FILTER (fits) AS valid_count
FROM judged
GROUP BY ALL
