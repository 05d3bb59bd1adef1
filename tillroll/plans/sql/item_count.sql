-- Detail rows of 2025 per user.
SELECT i.user_id, count(*) AS items
FROM purchase_items i
JOIN purchases p ON i.user_id = p.user_id AND i.purchase_id = p.purchase_id
JOIN stores s ON s.store_id = p.store_id
WHERE p.purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
GROUP BY i.user_id
