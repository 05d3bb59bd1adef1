-- Each batch's discount against its gross.
WITH texts AS (
    SELECT r.receipt_id, r.pages,
           CASE WHEN b.page_no IS NULL THEN r.joined END AS text,
           e.error
    FROM (SELECT receipt_id, count(*) AS pages, string_agg(text || chr(10), '' ORDER BY page_no) AS joined
          FROM receipt_pages GROUP BY receipt_id) r
    LEFT JOIN (SELECT receipt_id, min(page_no) AS page_no FROM receipt_pages
               WHERE error IS NOT NULL OR text IS NULL GROUP BY receipt_id) b ON b.receipt_id = r.receipt_id
    LEFT JOIN receipt_pages e ON e.receipt_id = b.receipt_id AND e.page_no = b.page_no
), items AS (
    SELECT * FROM printed_items
), status AS (
    SELECT t.receipt_id,
           CASE WHEN t.text IS NULL THEN 'unreadable'
                WHEN coalesce(a.bad, 0) > 0 OR TRY_CAST(a.total AS DECIMAL(18,4)) IS NULL AND a.total IS NOT NULL THEN 'bad_number'
                WHEN coalesce(a.blocks, 0) = 0 THEN 'no_items'
                ELSE 'ok' END AS status,
           coalesce(a.blocks, 0)::BIGINT AS items,
           a.total AS total
    FROM texts t LEFT JOIN (
        SELECT receipt_id, count(*) AS blocks,
               count(*) FILTER (WHERE quantity IS NULL OR unit_price IS NULL OR line_total IS NULL) AS bad,
               sum(line_total) AS total
        FROM items GROUP BY receipt_id) a ON a.receipt_id = t.receipt_id
), judged AS (
    SELECT *, CASE WHEN description IS NULL OR description = '' THEN 'no_description'
                   WHEN quantity IS NULL OR quantity < 0.01 THEN 'bad_quantity'
                   WHEN unit IS NULL OR unit NOT IN ('UN', 'KG', 'LT', 'G', 'ML') THEN 'bad_unit'
                   WHEN unit_price IS NULL OR unit_price < 0.01 THEN 'bad_price'
                   WHEN TRY_CAST(round(quantity * unit_price, 4) AS DECIMAL(18,4)) IS NULL THEN 'bad_price' END AS reject_reason
    FROM manual_entries
), manual AS (
    SELECT source_key, line_no, 'MANUAL' AS code, description, quantity, unit, unit_price,
           CASE WHEN reject_reason IS NULL THEN TRY_CAST(round(quantity * unit_price, 4) AS DECIMAL(18,4)) END AS line_total,
           reject_reason
    FROM judged
), keys AS (
    SELECT DISTINCT source_key, origin, user_id, store_id, purchase_date, discount, submitted_at FROM manifest
), g AS (
    SELECT k.source_key, k.origin, CASE WHEN s.status = 'ok' THEN TRY_CAST(s.total AS DECIMAL(18,4)) END AS gross_total,
           coalesce(k.discount, 0)::DECIMAL(18,4) AS discount
    FROM keys k LEFT JOIN status s ON s.receipt_id = k.source_key WHERE k.origin = 'receipt'
    UNION ALL
    SELECT k.source_key, k.origin, TRY_CAST(m.total AS DECIMAL(18,4)), coalesce(k.discount, 0)::DECIMAL(18,4)
    FROM keys k LEFT JOIN (SELECT source_key, sum(line_total) AS total FROM manual
                           WHERE reject_reason IS NULL GROUP BY source_key) m ON m.source_key = k.source_key
    WHERE k.origin = 'manual'
)
SELECT source_key, origin, gross_total, discount,
       coalesce(CASE WHEN origin = 'receipt' THEN gross_total IS NOT NULL AND discount >= 0 AND discount <= gross_total
                     ELSE gross_total IS NOT NULL AND discount >= 0 END, false) AS valid
FROM g
