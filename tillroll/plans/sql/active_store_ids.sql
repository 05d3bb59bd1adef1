-- Distinct (user, store) among the headers of 2025, null stores left out.
SELECT DISTINCT user_id, store_id
FROM purchases
WHERE purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AND store_id IS NOT NULL
