-- Every store by name then id, with its one-line address (null when any part is null).
SELECT store_id, name, city,
       name || ', ' || city || ', ' || state || ', ' || street || ', ' || street_number || ', ' || postal_code AS address,
       tax_id
FROM stores
ORDER BY name, store_id
