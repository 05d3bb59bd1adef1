-- Net paid per user and month of 2025 at stores named 'Super Sol', in any city.
SELECT user_id, date_trunc('month', purchase_date)::DATE AS month,
       strftime(date_trunc('month', purchase_date)::DATE, '%B/%Y') AS month_label,
       coalesce(sum(net_paid), 0)::DECIMAL(28,4) AS spend
FROM purchases
WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND store_id IN (SELECT store_id FROM stores WHERE name IN ('Super Sol'))
GROUP BY 1, 2, 3
