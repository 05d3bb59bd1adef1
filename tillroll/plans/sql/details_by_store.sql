-- Details of 2025 at stores named 'Super Sol' or 'Mercado Bom Preço', in any city.
SELECT i.purchase_id, i.user_id, p.purchase_date, i.line_no, i.code, i.description, i.quantity, i.unit,
       i.unit_price, i.line_total, s.name AS store_name, s.city
FROM purchase_items i
JOIN purchases p ON i.user_id = p.user_id AND i.purchase_id = p.purchase_id
JOIN stores s ON s.store_id = p.store_id
WHERE p.purchase_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
  AND s.name IN ('Super Sol', 'Mercado Bom Preço')
