-- Stores with a purchase in 2025, by name then id.
SELECT store_id, name, city
FROM stores
WHERE store_id IN (SELECT store_id FROM purchases
                   WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
ORDER BY name, store_id
