-- The 31 dates ending on 2026-06-30.
SELECT purchase_id, user_id, store_id, purchase_date, gross_total, discount, net_paid, created_at
FROM purchases
WHERE purchase_date BETWEEN DATE '2026-05-31' AND DATE '2026-06-30'
