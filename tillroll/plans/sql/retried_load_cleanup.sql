-- Purchases that equal one created at most 15 minutes earlier, with the latest such purchase.
SELECT r.purchase_id,
       (SELECT arg_max(e.purchase_id, (e.created_at, e.purchase_id)) FROM purchases e
        WHERE e.user_id = r.user_id AND e.store_id IS NOT DISTINCT FROM r.store_id
          AND e.purchase_date = r.purchase_date AND e.gross_total = r.gross_total
          AND e.discount IS NOT DISTINCT FROM r.discount AND e.net_paid IS NOT DISTINCT FROM r.net_paid
          AND (e.created_at, e.purchase_id) < (r.created_at, r.purchase_id)
          AND e.created_at >= r.created_at - INTERVAL 15 MINUTE) AS retry_of,
       r.user_id, r.net_paid,
       (SELECT count(*) FROM purchase_items i WHERE i.user_id = r.user_id AND i.purchase_id = r.purchase_id) AS items
FROM purchases r
WHERE retry_of IS NOT NULL
