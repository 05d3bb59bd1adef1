-- Net paid per calendar month of 2025, all users together.
WITH monthly AS (
    SELECT date_trunc('month', purchase_date)::DATE AS month,
           coalesce(sum(net_paid), 0)::DECIMAL(28,4) AS spend
    FROM purchases WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY date_trunc('month', purchase_date)::DATE
)
SELECT month, strftime(month, '%B/%Y') AS month_label, spend FROM monthly ORDER BY month
