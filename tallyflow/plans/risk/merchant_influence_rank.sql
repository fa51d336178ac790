WITH RECURSIVE payments AS (
    SELECT 'account ' || account_number AS account, 'merchant ' || merchant_name AS merchant,
           merchant_name, count(*) AS weight
    FROM stored_transactions
    WHERE account_number IS NOT NULL AND merchant_name IS NOT NULL
    GROUP BY ALL
), arcs AS (
    SELECT sender, receiver, weight / sum(weight) OVER (PARTITION BY sender) AS share,
           count(DISTINCT sender) OVER () AS nodes
    FROM (SELECT account AS sender, merchant AS receiver, weight FROM payments
          UNION ALL SELECT merchant, account, weight FROM payments)
), scores AS (
    SELECT DISTINCT 0 AS iteration, sender AS node, 1 / nodes AS score FROM arcs
    UNION ALL
    SELECT iteration + 1, receiver, 0.15::DOUBLE / nodes + 0.85 * sum(score * share)
    FROM scores JOIN arcs ON sender = node
    WHERE iteration < 10
    GROUP BY iteration, receiver, nodes
)
SELECT merchant_name, score, count(*) AS account_count
FROM payments JOIN scores ON node = merchant AND iteration = 10
GROUP BY ALL
