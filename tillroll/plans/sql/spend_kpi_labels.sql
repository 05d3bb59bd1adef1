-- Period total and monthly mean of 2025 per user as currency labels.
WITH monthly AS (
    SELECT user_id, date_trunc('month', purchase_date)::DATE AS month,
           coalesce(sum(net_paid), 0)::DECIMAL(28,4) AS spend
    FROM purchases WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
    GROUP BY user_id, date_trunc('month', purchase_date)::DATE
), kpis AS (
    SELECT user_id, sum(spend) AS total, sum(spend)::DOUBLE / count(*) AS mean FROM monthly GROUP BY user_id
)
SELECT user_id, 'R$ ' || format('{:,.2f}', total::DOUBLE) AS total_label,
       'R$ ' || format('{:,.2f}', mean) AS mean_label
FROM kpis
