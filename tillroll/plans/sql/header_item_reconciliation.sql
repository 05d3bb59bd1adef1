-- Stored gross against the sum of stored line totals per header.
WITH sums AS (
    SELECT user_id, purchase_id, count(*) AS items, sum(line_total) AS items_total
    FROM purchase_items GROUP BY user_id, purchase_id
)
SELECT p.purchase_id, p.user_id, p.gross_total, coalesce(s.items, 0)::BIGINT AS items,
       s.items_total::DECIMAL(28,4) AS items_total,
       (p.gross_total - s.items_total)::DECIMAL(29,4) AS difference,
       coalesce((p.gross_total - s.items_total) = 0, false) AS matches
FROM purchases p LEFT JOIN sums s ON s.user_id = p.user_id AND s.purchase_id = p.purchase_id
