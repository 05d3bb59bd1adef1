-- Each date's highest price of a user's product against the one of the last date before it.
WITH daily AS (
    SELECT i.user_id, i.code, i.description, p.purchase_date AS day, max(i.unit_price) AS price
    FROM purchase_items i
    JOIN purchases p ON i.user_id = p.user_id AND i.purchase_id = p.purchase_id
    JOIN stores s ON s.store_id = p.store_id
    WHERE i.code IS NOT NULL AND i.description IS NOT NULL AND i.unit_price IS NOT NULL
    GROUP BY ALL
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, code, description ORDER BY day) AS k FROM daily
), changes AS (
    SELECT a.*, CASE WHEN b.price <> 0 THEN 100 * (a.price::DOUBLE - b.price::DOUBLE) / b.price::DOUBLE END AS change
    FROM numbered a
    LEFT JOIN numbered b ON a.user_id = b.user_id AND a.code = b.code AND a.description = b.description AND a.k = b.k + 1
), spread AS (
    SELECT user_id, code, description, count(*) AS dates, max(change) AS highest, min(change) AS lowest
    FROM changes GROUP BY ALL HAVING count(*) > 1
)
SELECT user_id, code, description, dates, day AS last_date, price AS last_price, change AS last_change_pct,
       highest AS max_change_pct, lowest AS min_change_pct
FROM spread JOIN changes USING (user_id, code, description)
WHERE k = dates
