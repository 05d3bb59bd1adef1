-- Every item block of each readable receipt, numbered from 1.
SELECT * FROM printed_items
