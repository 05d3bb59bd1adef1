-- Each receipt's pages joined in page order, each followed by a newline.
WITH texts AS (
    SELECT r.receipt_id, r.pages,
           CASE WHEN b.page_no IS NULL THEN r.joined END AS text,
           e.error
    FROM (SELECT receipt_id, count(*) AS pages, string_agg(text || chr(10), '' ORDER BY page_no) AS joined
          FROM receipt_pages GROUP BY receipt_id) r
    LEFT JOIN (SELECT receipt_id, min(page_no) AS page_no FROM receipt_pages
               WHERE error IS NOT NULL OR text IS NULL GROUP BY receipt_id) b ON b.receipt_id = r.receipt_id
    LEFT JOIN receipt_pages e ON e.receipt_id = b.receipt_id AND e.page_no = b.page_no
)
SELECT receipt_id, pages, text, error FROM texts
