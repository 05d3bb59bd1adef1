-- Forecasts that rest on 2025 against the spend of the first half of 2026, per number of months ahead.
WITH monthly AS (
    SELECT user_id, date_trunc('month', purchase_date)::DATE AS month, coalesce(sum(net_paid), 0)::DOUBLE AS spend
    FROM purchases WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2026-06-30' GROUP BY ALL
), learned AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY month)::DOUBLE AS x
    FROM monthly WHERE month < DATE '2026-01-01'
), line AS (
    SELECT user_id, count(*) AS n, max(month) AS last_month, avg(spend) AS mean,
           CASE WHEN count(*) = 1 THEN 0 ELSE regr_slope(spend, x) END AS slope, avg(x) AS mean_x
    FROM learned GROUP BY user_id
), forecast AS (
    SELECT user_id, h::INTEGER AS h, mean, (last_month + to_months(h::INTEGER))::DATE AS month,
           mean + slope * (n + h - mean_x) AS value
    FROM line, range(1, 7) r(h)
)
SELECT h, count(*) AS forecasts, avg(value), avg(spend), avg(abs(value - spend)), avg(abs(mean - spend))
FROM forecast JOIN monthly USING (user_id, month) WHERE month >= DATE '2026-01-01' GROUP BY h
