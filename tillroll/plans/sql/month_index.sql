-- Each user's observed months of 2025 numbered 1 to n.
WITH monthly AS (
    SELECT user_id, date_trunc('month', purchase_date)::DATE AS month,
           coalesce(sum(net_paid), 0)::DECIMAL(28,4) AS spend
    FROM purchases WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY user_id, date_trunc('month', purchase_date)::DATE
)
SELECT user_id, month, spend, row_number() OVER (PARTITION BY user_id ORDER BY month)::INTEGER AS idx
FROM monthly
