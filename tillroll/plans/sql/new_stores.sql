-- Valid submissions with a user, told new or duplicate by stripped (name, city).
WITH checked AS (
    SELECT *,
           CASE WHEN name IS NULL OR name = '' OR city IS NULL OR city = '' OR tax_id IS NULL OR tax_id = ''
                     OR street IS NULL OR street = '' OR street_number IS NULL OR street_number = ''
                     OR postal_code IS NULL OR postal_code = '' OR state IS NULL OR state = '' THEN 'missing_field'
                WHEN length(name) < 3 THEN 'short_name'
                WHEN length(city) < 2 THEN 'short_city'
                WHEN length(tax_id) < 14 THEN 'short_tax_id'
                WHEN length(postal_code) < 8 THEN 'short_postal_code'
                WHEN state NOT IN ('AC', 'AL', 'AP', 'AM', 'BA', 'CE', 'DF', 'ES', 'GO', 'MA', 'MT', 'MS', 'MG', 'PA',
                                   'PB', 'PR', 'PE', 'PI', 'RJ', 'RN', 'RS', 'RO', 'RR', 'SC', 'SP', 'SE', 'TO')
                     THEN 'bad_state'
           END AS error
    FROM store_submissions
), c AS (
    SELECT arrival,
           regexp_replace(name, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS name,
           regexp_replace(city, '^[\t-\r \x{85}\p{Z}]+|[\t-\r \x{85}\p{Z}]+$', '', 'g') AS city
    FROM checked WHERE error IS NULL AND user_id IS NOT NULL
)
SELECT arrival, name, city,
       CASE WHEN EXISTS (SELECT 1 FROM stores s WHERE s.name = c.name AND s.city = c.city)
              OR EXISTS (SELECT 1 FROM c c2 WHERE c2.name = c.name AND c2.city = c.city AND c2.arrival < c.arrival)
            THEN 'duplicate' ELSE 'new' END AS outcome
FROM c
