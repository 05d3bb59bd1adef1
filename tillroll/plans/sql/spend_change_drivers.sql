-- Prices, quantities and products behind each user's change in spending from 2024 to 2025.
WITH yearly AS (
    SELECT i.user_id, i.code, i.description, i.unit, year(p.purchase_date) AS y,
           sum(i.quantity) AS quantity, sum(i.line_total) AS spend
    FROM purchase_items i JOIN purchases p USING (user_id, purchase_id) JOIN stores s ON s.store_id = p.store_id
    WHERE year(p.purchase_date) IN (2024, 2025) AND i.description IS NOT NULL
    GROUP BY ALL HAVING sum(i.quantity) > 0 AND sum(i.line_total) > 0
), paired AS (
    SELECT coalesce(a.user_id, b.user_id) AS user_id, a.quantity AS q0, a.spend AS s0, b.quantity AS q1, b.spend AS s1
    FROM (SELECT * FROM yearly WHERE y = 2024) a FULL JOIN (SELECT * FROM yearly WHERE y = 2025) b
      ON a.user_id = b.user_id AND a.code IS NOT DISTINCT FROM b.code AND a.description = b.description
     AND a.unit IS NOT DISTINCT FROM b.unit
), sums AS (
    SELECT user_id, sum(s0) FILTER (s1 > 0) AS kept_before, sum(s1) FILTER (s0 > 0) AS kept_now,
           sum(q1::DOUBLE * s0::DOUBLE / q0::DOUBLE) AS kept_at_old_prices,
           coalesce(sum(s0) FILTER (s1 IS NULL), 0) AS dropped, coalesce(sum(s1) FILTER (s0 IS NULL), 0) AS added
    FROM paired GROUP BY user_id
)
SELECT user_id, kept_before, kept_now, kept_at_old_prices, 100 * kept_now::DOUBLE / kept_at_old_prices AS price_index,
       100 * kept_at_old_prices / kept_before::DOUBLE AS quantity_index, dropped, added
FROM sums WHERE kept_before IS NOT NULL
