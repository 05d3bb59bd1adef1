-- Each user's mean spend per calendar month of the year against their mean month.
WITH monthly AS (
    SELECT user_id, date_trunc('month', purchase_date)::DATE AS month, coalesce(sum(net_paid), 0) AS spend
    FROM purchases GROUP BY 1, 2
), base AS (
    SELECT user_id, avg(spend::DOUBLE) AS user_mean, count(*) AS user_months FROM monthly GROUP BY user_id
), by_month AS (
    SELECT user_id, month(month)::INTEGER AS month_of_year, count(*) AS years, avg(spend::DOUBLE) AS mean_spend
    FROM monthly GROUP BY 1, 2
)
SELECT m.user_id, m.month_of_year, m.years, m.mean_spend, b.user_mean, b.user_months,
       CASE WHEN b.user_mean <> 0 THEN m.mean_spend / b.user_mean END AS seasonal_index
FROM by_month m JOIN base b ON b.user_id = m.user_id
