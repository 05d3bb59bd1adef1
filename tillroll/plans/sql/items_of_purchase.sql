-- Line items of purchase 1, repeats kept.
SELECT purchase_id, user_id, line_no, code, description, quantity, unit, unit_price, line_total
FROM purchase_items
WHERE purchase_id = 1
