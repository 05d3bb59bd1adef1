-- Each user's actual months of 2025 followed by the six projected ones, in thousands.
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
)
SELECT user_id, month, 'actual' AS kind, (spend / 1000)::DOUBLE AS value_k FROM monthly
UNION ALL
SELECT user_id, (last_month + to_months(h::INTEGER))::DATE AS month, 'forecast' AS kind,
       (intercept + slope * (months + h)) / 1000 AS value_k
FROM trend, range(1, 7) r(h)
