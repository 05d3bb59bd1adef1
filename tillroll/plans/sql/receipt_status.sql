-- Each receipt classified as unreadable, bad_number, no_items or ok.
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
)
SELECT receipt_id, status, items, CASE WHEN status = 'ok' THEN TRY_CAST(total AS DECIMAL(18,4)) END AS gross_total FROM status
