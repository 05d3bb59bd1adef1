-- Every purchase with the first day of its month as the partition value.
SELECT purchase_id, user_id, store_id, purchase_date, gross_total, discount, net_paid, created_at,
       date_trunc('month', purchase_date)::DATE AS purchase_month
FROM purchases
