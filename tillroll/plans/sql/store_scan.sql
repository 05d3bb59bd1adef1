-- Every store, by name then id.
SELECT store_id, name, city, state, street, street_number, postal_code, tax_id, added_by
FROM stores
ORDER BY name, store_id
