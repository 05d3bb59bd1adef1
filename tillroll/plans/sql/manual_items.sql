-- Typed-in lines judged; accepted ones get their line total.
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
)
SELECT source_key, line_no, code, description, quantity, unit, unit_price, line_total, reject_reason FROM manual
