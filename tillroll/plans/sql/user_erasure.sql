-- Rows that go when the users without an email address are erased, per table.
WITH gone AS (
    SELECT user_id FROM contacts WHERE coalesce(email, '') = ''
), keys AS (
    SELECT source_key FROM manifest WHERE user_id IN (FROM gone)
)
SELECT 'contacts' AS table_name, count(*) AS rows_before, count(*) FILTER (user_id IN (FROM gone)) AS erased, 0 AS unlinked FROM contacts
UNION ALL SELECT 'purchases', count(*), count(*) FILTER (user_id IN (FROM gone)), 0 FROM purchases
UNION ALL SELECT 'purchase_items', count(*), count(*) FILTER (user_id IN (FROM gone)), 0 FROM purchase_items
UNION ALL SELECT 'manifest', count(*), count(*) FILTER (user_id IN (FROM gone)), 0 FROM manifest
UNION ALL SELECT 'store_submissions', count(*), count(*) FILTER (user_id IN (FROM gone)), 0 FROM store_submissions
UNION ALL SELECT 'receipt_pages', count(*), count(*) FILTER (receipt_id IN (FROM keys)), 0 FROM receipt_pages
UNION ALL SELECT 'manual_entries', count(*), count(*) FILTER (source_key IN (FROM keys)), 0 FROM manual_entries
UNION ALL SELECT 'stores', count(*), 0, count(*) FILTER (added_by IN (FROM gone)) FROM stores
