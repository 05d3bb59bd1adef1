-- First run of the typed-in load: one status row per manifest manual key.
WITH judged AS (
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
FROM s
