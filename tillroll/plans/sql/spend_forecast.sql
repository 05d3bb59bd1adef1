-- Six months projected past the last observed month of 2025, all users together.
WITH monthly AS (
    SELECT date_trunc('month', purchase_date)::DATE AS month,
           coalesce(sum(net_paid), 0)::DECIMAL(28,4) AS spend
    FROM purchases WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY date_trunc('month', purchase_date)::DATE
), indexed AS (
    SELECT month, spend::DOUBLE AS y, row_number() OVER (ORDER BY month)::DOUBLE AS x FROM monthly
), trend AS (
    SELECT count(*) AS months, max(month) AS last_month,
           CASE WHEN count(*) = 1 THEN 0.0 ELSE regr_slope(y, x) END AS slope,
           CASE WHEN count(*) = 1 THEN avg(y) ELSE regr_intercept(y, x) END AS intercept
    FROM indexed HAVING count(*) > 0
)
SELECT h::INTEGER AS h, (last_month + to_months(h::INTEGER))::DATE AS month,
       intercept + slope * (months + h) AS forecast, (intercept + slope * (months + h)) / 1000 AS forecast_k
FROM trend, range(1, 7) r(h)
