-- Headers whose store is missing or not in the directory.
SELECT purchase_id, user_id, store_id, purchase_date, net_paid
FROM purchases p
WHERE p.store_id IS NULL OR NOT EXISTS (SELECT 1 FROM stores s WHERE s.store_id = p.store_id)
