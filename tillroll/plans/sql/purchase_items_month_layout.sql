-- Every purchase item with the first day of its purchase's month.
SELECT i.purchase_id, i.user_id, i.line_no, i.code, i.description, i.quantity, i.unit, i.unit_price, i.line_total,
       date_trunc('month', p.purchase_date)::DATE AS purchase_month
FROM purchase_items i
LEFT JOIN purchases p ON i.user_id = p.user_id AND i.purchase_id = p.purchase_id
