-- Each user's spend and purchases in 2024 against 2025.
WITH rows AS (
    SELECT user_id, net_paid,
           purchase_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31' AS a,
           purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31' AS b
    FROM purchases
    WHERE purchase_date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
       OR purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), agg AS (
    SELECT user_id, count(*) FILTER (WHERE a) AS purchases_first, count(*) FILTER (WHERE b) AS purchases_second,
           coalesce(sum(net_paid) FILTER (WHERE a), 0)::DECIMAL(28,4) AS spend_first,
           coalesce(sum(net_paid) FILTER (WHERE b), 0)::DECIMAL(28,4) AS spend_second
    FROM rows GROUP BY user_id
)
SELECT user_id, purchases_first, spend_first, purchases_second, spend_second,
       (spend_second - spend_first)::DECIMAL(29,4) AS change,
       CASE WHEN spend_first <> 0 THEN 100.0 * (spend_second - spend_first)::DOUBLE / spend_first::DOUBLE END AS change_pct
FROM agg
