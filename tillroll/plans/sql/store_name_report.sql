-- Each user's report summary of 2025 for every store name alone.
WITH named AS (
    SELECT p.*, s.name AS store_name FROM purchases p JOIN stores s USING (store_id)
    WHERE p.purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), monthly AS (
    SELECT user_id, store_name, date_trunc('month', purchase_date)::DATE AS month,
           coalesce(sum(net_paid), 0)::DECIMAL(28,4) AS spend
    FROM named GROUP BY ALL
), indexed AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, store_name ORDER BY month)::DOUBLE AS x FROM monthly
), spending AS (
    SELECT user_id, store_name, count(*) AS months, sum(spend)::DECIMAL(28,4) AS total, max(month) AS last_month,
           sum(spend)::DOUBLE / count(*) AS mean,
           CASE WHEN count(*) = 1 THEN 0 ELSE regr_slope(spend::DOUBLE, x) END AS slope,
           CASE WHEN count(*) = 1 THEN sum(spend)::DOUBLE ELSE regr_intercept(spend::DOUBLE, x) END AS intercept
    FROM indexed GROUP BY ALL
), bought AS (
    SELECT n.user_id, n.store_name, i.code, i.description, i.unit_price
    FROM named n JOIN purchase_items i USING (user_id, purchase_id)
), products AS (
    SELECT user_id, store_name, count(unit_price) AS n, max(unit_price) AS hi, min(unit_price) AS lo,
           sum(unit_price)::DOUBLE / nullif(count(unit_price), 0) AS mean_price
    FROM bought WHERE code IS NOT NULL AND description IS NOT NULL GROUP BY user_id, store_name, code, description
), swings AS (
    SELECT user_id, store_name, count(*) AS products,
           max(100 * (hi::DOUBLE - mean_price) / mean_price) FILTER (WHERE n > 1 AND hi > lo) AS up,
           min(100 * (lo::DOUBLE - mean_price) / mean_price) FILTER (WHERE n > 1 AND hi > lo) AS down
    FROM products GROUP BY ALL
), counts AS (
    SELECT user_id, store_name, count(*) AS items FROM bought GROUP BY ALL
)
SELECT user_id, store_name, items, coalesce(products, 0), months, total, mean, slope, intercept,
       (last_month + INTERVAL 1 MONTH)::DATE AS next_month, intercept + slope * (months + 1) AS next_forecast, up, down
FROM counts JOIN spending USING (user_id, store_name) LEFT JOIN swings USING (user_id, store_name)
