-- Extremes against the mean, in percent, per product of 2025.
WITH stats AS (
    SELECT i.code, i.description,
           CASE WHEN count(i.unit_price) > 0 THEN sum(i.unit_price)::DOUBLE / count(i.unit_price) END AS mean_price,
           max(i.unit_price) AS max_price, min(i.unit_price) AS min_price, count(i.unit_price) AS n
    FROM purchase_items i
JOIN purchases p ON i.user_id = p.user_id AND i.purchase_id = p.purchase_id
JOIN stores s ON s.store_id = p.store_id
WHERE p.purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
      AND i.code IS NOT NULL AND i.description IS NOT NULL
    GROUP BY i.code, i.description
), variation AS (
    SELECT *,
           CASE WHEN mean_price <> 0 THEN 100.0 * (max_price::DOUBLE - mean_price) / mean_price END AS up_pct,
           CASE WHEN mean_price <> 0 THEN 100.0 * (min_price::DOUBLE - mean_price) / mean_price END AS down_pct
    FROM stats
)
SELECT code, description, mean_price, max_price, min_price, n, up_pct, down_pct FROM variation
