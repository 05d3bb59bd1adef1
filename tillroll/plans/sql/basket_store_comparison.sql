-- What each user's products cost at each of the user's stores in 2025.
WITH rows AS (
    SELECT i.user_id, i.code, i.description, i.unit, i.quantity, i.unit_price, s.name AS store_name
    FROM purchase_items i JOIN purchases p USING (user_id, purchase_id) JOIN stores s ON s.store_id = p.store_id
    WHERE p.purchase_date BETWEEN '2025-01-01' AND '2025-12-31'
      AND i.code IS NOT NULL AND i.description IS NOT NULL AND i.unit_price IS NOT NULL AND i.quantity > 0
), price AS (
    SELECT code, description, unit, store_name, sum(unit_price)::DOUBLE / count(*) AS price FROM rows GROUP BY ALL
), stops AS (
    SELECT DISTINCT user_id, store_name FROM rows
)
SELECT t.user_id, t.store_name,
       (SELECT count(DISTINCT (b.code, b.description, b.unit)) FROM rows b WHERE b.user_id = t.user_id) AS basket_products,
       count(DISTINCT (r.code, r.description, r.unit)) AS products,
       sum(r.quantity * r.unit_price)::DOUBLE AS paid,
       sum(r.quantity::DOUBLE * p.price) AS cost_here,
       CASE WHEN sum(r.quantity * r.unit_price) > 0
            THEN 100 * sum(r.quantity::DOUBLE * p.price) / sum(r.quantity * r.unit_price)::DOUBLE END AS cost_pct
FROM stops t JOIN rows r ON r.user_id = t.user_id
JOIN price p ON (p.code, p.description, p.unit, p.store_name) = (r.code, r.description, r.unit, t.store_name)
GROUP BY t.user_id, t.store_name
