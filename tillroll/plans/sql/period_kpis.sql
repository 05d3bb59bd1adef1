-- Total and mean monthly spend of 2025, all users together.
WITH monthly AS (
    SELECT date_trunc('month', purchase_date)::DATE AS month,
           coalesce(sum(net_paid), 0)::DECIMAL(28,4) AS spend
    FROM purchases WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY date_trunc('month', purchase_date)::DATE
)
SELECT count(*) AS months, sum(spend)::DECIMAL(28,4) AS total,
       sum(spend)::DOUBLE / count(*) AS mean,
       (sum(spend) / 1000)::DOUBLE AS total_k, sum(spend)::DOUBLE / count(*) / 1000 AS mean_k
FROM monthly
HAVING count(*) > 0
