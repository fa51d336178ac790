-- Level by level: each frequent set is extended, in every basket that holds it, by a later product.
WITH RECURSIVE contents AS MATERIALIZED (
    SELECT *, count(DISTINCT transaction_id) OVER () AS total FROM ${basket_contents}
), held AS (
    SELECT transaction_id, [product] AS products, total, count(*) OVER (PARTITION BY product) AS basket_count
    FROM contents
    UNION ALL
    SELECT h.transaction_id, list_append(h.products, c.product), h.total,
           count(*) OVER (PARTITION BY h.products, c.product)
    FROM held h JOIN contents c ON c.transaction_id = h.transaction_id AND c.product > h.products[-1]
    WHERE h.basket_count >= 3 AND h.basket_count * 1000 >= h.total
)
SELECT DISTINCT products, len(products)::INTEGER AS set_size, basket_count, basket_count / total AS support
FROM held
WHERE basket_count >= 3 AND basket_count * 1000 >= total
