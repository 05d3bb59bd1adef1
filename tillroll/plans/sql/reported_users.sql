-- Users with a detail row of 2025 at a store whose name is among the period's active stores.
WITH details AS (
    SELECT i.user_id, s.name AS store_name
    FROM purchase_items i
    JOIN purchases p ON i.user_id = p.user_id AND i.purchase_id = p.purchase_id
    JOIN stores s ON s.store_id = p.store_id
    WHERE p.purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), names AS (
    SELECT DISTINCT name FROM stores
    WHERE store_id IN (SELECT store_id FROM purchases
                       WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31')
), items AS (
    SELECT user_id, count(*) AS items FROM details WHERE store_name IN (SELECT name FROM names) GROUP BY user_id
), headers AS (
    SELECT user_id, count(*) AS headers FROM purchases
    WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' GROUP BY user_id
)
SELECT i.user_id, h.headers, i.items FROM items i JOIN headers h ON h.user_id = i.user_id
