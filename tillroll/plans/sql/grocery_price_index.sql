-- A chained index of product prices, over the products that neighbouring months share.
WITH monthly AS (
    SELECT i.code, i.description, date_trunc('month', p.purchase_date)::DATE AS month,
           sum(i.unit_price)::DOUBLE / count(i.unit_price) AS price
    FROM purchase_items i JOIN purchases p USING (user_id, purchase_id) JOIN stores s USING (store_id)
    WHERE i.code IS NOT NULL AND i.description IS NOT NULL AND i.unit_price IS NOT NULL
    GROUP BY ALL HAVING sum(i.unit_price) <> 0
), months AS (
    SELECT month, lag(month) OVER (ORDER BY month) AS earlier FROM (SELECT DISTINCT month FROM monthly)
), steps AS (
    SELECT m.month, count(b.price) AS matched,
           exp(sum(ln(a.price / b.price)) / nullif(count(b.price), 0)) AS g
    FROM months m JOIN monthly a ON a.month = m.month
    LEFT JOIN monthly b ON b.month = m.earlier AND b.code = a.code AND b.description = a.description
    GROUP BY m.month
)
SELECT month, matched, 100 * (g - 1) AS change_pct,
       100 * product(coalesce(g, 1)) OVER (ORDER BY month) AS price_index
FROM steps
