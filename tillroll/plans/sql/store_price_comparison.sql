-- Mean price of each product per store name in 2025, against the cheapest store name.
WITH means AS (
    SELECT i.code, i.description, s.name AS store_name, count(*) AS n, avg(i.unit_price::DOUBLE) AS mean_price
    FROM purchase_items i
    JOIN purchases p ON i.user_id = p.user_id AND i.purchase_id = p.purchase_id
    JOIN stores s ON s.store_id = p.store_id
    WHERE p.purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
      AND i.code IS NOT NULL AND i.description IS NOT NULL AND i.unit_price IS NOT NULL
    GROUP BY ALL
), lowest AS (
    SELECT code, description, min(mean_price) AS cheapest_price
    FROM means GROUP BY ALL HAVING count(*) > 1
)
SELECT code, description, store_name, n, mean_price, cheapest_price,
       CASE WHEN cheapest_price <> 0 THEN 100 * (mean_price - cheapest_price) / cheapest_price END AS above_pct
FROM means JOIN lowest USING (code, description)
