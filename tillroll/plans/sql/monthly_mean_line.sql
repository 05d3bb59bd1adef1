-- Mean monthly spend in thousands beside each month, for users with three or more months.
WITH monthly AS (
    SELECT user_id, date_trunc('month', purchase_date)::DATE AS month,
           coalesce(sum(net_paid), 0)::DECIMAL(28,4) AS spend
    FROM purchases WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY user_id, date_trunc('month', purchase_date)::DATE
)
SELECT user_id, month, (spend / 1000)::DOUBLE AS spend_k,
       CASE WHEN count(*) OVER (PARTITION BY user_id) >= 3
            THEN avg((spend / 1000)::DOUBLE) OVER (PARTITION BY user_id) END AS mean_line
FROM monthly
