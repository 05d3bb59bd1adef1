-- Accepted typed-in lines with their batch's store and totals as text.
WITH lines AS (
    SELECT *, TRY_CAST(round(quantity * unit_price, 4) AS DECIMAL(18,4)) AS line_total
    FROM manual_entries
    WHERE description <> '' AND quantity >= 0.01 AND unit_price >= 0.01 AND unit IN ('UN', 'KG', 'LT', 'G', 'ML')
), totals AS (
    SELECT source_key, sum(line_total) AS gross FROM lines GROUP BY source_key
), batches AS (
    SELECT DISTINCT source_key, store_id, purchase_date, coalesce(discount, 0) AS discount
    FROM manifest WHERE origin = 'manual'
)
SELECT l.source_key, l.line_no, strftime(b.purchase_date, '%Y-%m-%d') AS purchase_day, s.name || ' - ' || s.city AS store_label,
       l.description, printf('R$ %.2f', l.unit_price::DOUBLE), printf('R$ %.2f', l.line_total::DOUBLE),
       printf('R$ %.2f', t.gross::DOUBLE), printf('R$ %.2f', b.discount::DOUBLE),
       printf('R$ %.2f', (t.gross - b.discount)::DOUBLE)
FROM lines l JOIN totals t USING (source_key) JOIN batches b USING (source_key) LEFT JOIN stores s USING (store_id)
WHERE l.line_total IS NOT NULL
