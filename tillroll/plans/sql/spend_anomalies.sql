-- Purchases and months at least three standard deviations from the user's own mean (baselines of five or more).
WITH p AS (
    SELECT user_id, purchase_id, purchase_date AS period_start, net_paid::DOUBLE AS amount
    FROM purchases WHERE net_paid IS NOT NULL
), m AS (
    SELECT user_id, NULL::BIGINT AS purchase_id, date_trunc('month', purchase_date)::DATE AS period_start,
           coalesce(sum(net_paid), 0)::DOUBLE AS amount
    FROM purchases WHERE net_paid IS NOT NULL GROUP BY 1, 3
), scored AS (
    SELECT 'purchase' AS kind, *, avg(amount) OVER w AS baseline_mean, stddev_samp(amount) OVER w AS baseline_stddev,
           count(*) OVER w AS n
    FROM p WINDOW w AS (PARTITION BY user_id)
    UNION ALL
    SELECT 'month' AS kind, *, avg(amount) OVER w, stddev_samp(amount) OVER w, count(*) OVER w
    FROM m WINDOW w AS (PARTITION BY user_id)
)
SELECT kind, user_id, purchase_id, period_start, amount, baseline_mean, baseline_stddev,
       (amount - baseline_mean) / baseline_stddev AS z_score
FROM scored
WHERE n >= 5 AND baseline_stddev > 0 AND abs((amount - baseline_mean) / baseline_stddev) >= 3.0
