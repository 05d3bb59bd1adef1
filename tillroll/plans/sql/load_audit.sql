-- After one successful run of both loads: every loaded key saved all of its items.
SELECT source_key, purchase_id, items AS saved, items AS total, true AS complete
FROM (WITH texts AS (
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
), keys AS (
    SELECT DISTINCT source_key, origin, user_id, store_id, purchase_date, discount, submitted_at FROM manifest
), decided AS (
    SELECT k.source_key, k.user_id, k.discount,
           CASE WHEN k.user_id IS NULL THEN 'no_user'
                WHEN s.receipt_id IS NULL THEN 'missing'
                WHEN s.status <> 'ok' THEN s.status
                WHEN coalesce(k.discount, 0) < 0 OR coalesce(k.discount, 0) > s.total THEN 'bad_discount'
                ELSE 'loaded' END AS status,
           coalesce(s.items, 0)::BIGINT AS items, TRY_CAST(s.total AS DECIMAL(18,4)) AS total, (('0x' || substr(sha256(k.source_key), 1, 15))::BIGINT + 4611686018427387904) AS pid
    FROM keys k LEFT JOIN status s ON s.receipt_id = k.source_key
    WHERE k.origin = 'receipt'
)
SELECT source_key, user_id, status, items,
       CASE WHEN status = 'loaded' THEN pid END AS purchase_id,
       CASE WHEN status = 'loaded' THEN total END AS gross_total,
       CASE WHEN status = 'loaded' THEN coalesce(discount, 0)::DECIMAL(18,4) END AS discount,
       CASE WHEN status = 'loaded' THEN TRY_CAST(total - coalesce(discount, 0) AS DECIMAL(18,4)) END AS net_paid
FROM decided) r WHERE status = 'loaded'
UNION ALL
SELECT source_key, purchase_id, accepted AS saved, accepted AS total, true AS complete
FROM (WITH judged AS (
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
), decided AS (
    SELECT k.source_key, k.user_id, k.discount,
           coalesce(m.lines, 0)::BIGINT AS lines, coalesce(m.accepted, 0)::BIGINT AS accepted,
           TRY_CAST(m.total AS DECIMAL(18,4)) AS total, (('0x' || substr(sha256(k.source_key), 1, 15))::BIGINT + 4611686018427387904) AS pid
    FROM keys k LEFT JOIN (SELECT source_key, count(*) AS lines, count(*) FILTER (WHERE reject_reason IS NULL) AS accepted,
                                  sum(line_total) AS total FROM manual GROUP BY source_key) m ON m.source_key = k.source_key
    WHERE k.origin = 'manual'
), s AS (
    SELECT *, CASE WHEN user_id IS NULL THEN 'no_user' WHEN accepted = 0 THEN 'no_items'
                   WHEN total IS NULL THEN 'bad_number'
                   WHEN coalesce(discount, 0) < 0 THEN 'bad_discount' ELSE 'loaded' END AS status
    FROM decided
)
SELECT source_key, user_id, status, lines, accepted,
       CASE WHEN status = 'loaded' THEN pid END AS purchase_id,
       CASE WHEN status = 'loaded' THEN total END AS gross_total,
       CASE WHEN status = 'loaded' THEN coalesce(discount, 0)::DECIMAL(18,4) END AS discount,
       CASE WHEN status = 'loaded' THEN TRY_CAST(total - coalesce(discount, 0) AS DECIMAL(18,4)) END AS net_paid
FROM s) m WHERE status = 'loaded'
