WITH contents AS (SELECT *, count(*) OVER (PARTITION BY product) AS baskets FROM ${basket_contents})
SELECT *, pair_count / count_a AS confidence_a_to_b, pair_count / count_b AS confidence_b_to_a,
       pair_count * (SELECT count(DISTINCT transaction_id) FROM contents) / (count_a * count_b) AS lift
FROM (
    SELECT a.product AS product_a, b.product AS product_b, count(*) AS pair_count,
           a.baskets AS count_a, b.baskets AS count_b
    FROM contents a JOIN contents b ON a.transaction_id = b.transaction_id AND a.product < b.product
    GROUP BY ALL
)
WHERE pair_count >= 3
