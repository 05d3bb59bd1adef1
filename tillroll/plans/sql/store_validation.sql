-- Each store submission's first failing rule, on raw values.
SELECT arrival,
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
