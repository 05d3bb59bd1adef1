-- One point per purchase of 2025.
SELECT user_id, purchase_date, net_paid
FROM purchases
WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
