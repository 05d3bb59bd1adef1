-- Monthly spend of 2025 in thousands with one decimal and ' mil'.
WITH monthly AS (
    SELECT user_id, date_trunc('month', purchase_date)::DATE AS month,
           coalesce(sum(net_paid), 0)::DECIMAL(28,4) AS spend
    FROM purchases WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY user_id, date_trunc('month', purchase_date)::DATE
)
SELECT user_id, month, strftime(month, '%B/%Y') AS month_label,
       printf('%.1f mil', (spend / 1000)::DOUBLE) AS spend_label
FROM monthly
