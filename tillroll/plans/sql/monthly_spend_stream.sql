-- After the stream is consumed: net paid per user and calendar month over all dates.
SELECT user_id, date_trunc('month', purchase_date)::DATE AS month, coalesce(sum(net_paid), 0)::DECIMAL(28,4) AS spend
FROM purchases
GROUP BY user_id, date_trunc('month', purchase_date)::DATE
