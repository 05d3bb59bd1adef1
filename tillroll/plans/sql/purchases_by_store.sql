-- Headers of 2025 at any store named 'Super Sol' or 'Mercado Bom Preço'.
SELECT purchase_id, user_id, store_id, purchase_date, gross_total, discount, net_paid, created_at
FROM purchases
WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND store_id IN (SELECT store_id FROM stores WHERE name IN ('Super Sol', 'Mercado Bom Preço'))
