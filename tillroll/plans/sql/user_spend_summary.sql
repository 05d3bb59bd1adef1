-- One spending summary row per user of 2025.
WITH monthly AS (
    SELECT user_id, date_trunc('month', purchase_date)::DATE AS month,
           coalesce(sum(net_paid), 0)::DECIMAL(28,4) AS spend
    FROM purchases WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY user_id, date_trunc('month', purchase_date)::DATE
), indexed AS (
    SELECT user_id, month, spend::DOUBLE AS y, row_number() OVER (PARTITION BY user_id ORDER BY month)::DOUBLE AS x
    FROM monthly
), trend AS (
    SELECT user_id, count(*) AS months, max(month) AS last_month,
           CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(y, x) END AS slope,
           CASE WHEN count(*) = 1 THEN avg(y) ELSE regr_intercept(y, x) END AS intercept
    FROM indexed GROUP BY user_id
), kpis AS (
    SELECT user_id, count(*) AS months, sum(spend)::DECIMAL(28,4) AS total, sum(spend)::DOUBLE / count(*) AS mean
    FROM monthly GROUP BY user_id
)
SELECT k.user_id, k.months, k.total, k.mean, t.slope, t.intercept,
       (t.last_month + INTERVAL 1 MONTH)::DATE AS next_month, t.intercept + t.slope * (t.months + 1) AS next_forecast
FROM kpis k JOIN trend t ON t.user_id = k.user_id
