-- Headers without any line item.
SELECT purchase_id, user_id, store_id, purchase_date, gross_total, net_paid
FROM purchases p
WHERE NOT EXISTS (SELECT 1 FROM purchase_items i WHERE i.user_id = p.user_id AND i.purchase_id = p.purchase_id)
