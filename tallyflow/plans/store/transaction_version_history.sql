-- Cells are compared as text. An amount of -0.0 is the same as 0.0.
WITH cells AS (
    SELECT *, lag(cell) OVER (PARTITION BY transaction_id, name ORDER BY epoch_id) AS cell_before
    FROM (
        SELECT DISTINCT transaction_id, epoch_id,
               [COLUMNS(* EXCLUDE (transaction_id, epoch_id, written_at))::VARCHAR] AS "\0"
        FROM (SELECT * REPLACE (if(amount = 0, 0, amount) AS amount) FROM summary_changes)
    ) UNPIVOT (cell FOR name IN (COLUMNS(* EXCLUDE (transaction_id, epoch_id))))
), versions AS (
    SELECT transaction_id, epoch_id,
           string_agg(name, ',' ORDER BY name) FILTER (cell_before IS NOT NULL) AS changed_columns
    FROM cells
    WHERE cell IS DISTINCT FROM cell_before
    GROUP BY ALL
)
SELECT transaction_id, (row_number() OVER in_order)::INTEGER AS version_no,
       epoch_id AS from_epoch, lead(epoch_id) OVER in_order AS to_epoch, changed_columns, amount, total_price_spent
FROM versions JOIN (SELECT DISTINCT * FROM summary_changes) USING (transaction_id, epoch_id)
WINDOW in_order AS (PARTITION BY transaction_id ORDER BY epoch_id)
