-- Headers of 2025, both ends inclusive, in date order.
SELECT purchase_id, user_id, store_id, purchase_date, gross_total, discount, net_paid, created_at
FROM purchases
WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
ORDER BY purchase_date
