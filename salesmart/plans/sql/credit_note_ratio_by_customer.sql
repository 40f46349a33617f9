-- uses: current_invoices
SELECT customer_id, count(*) AS invoices, count(*) FILTER (WHERE is_credit_note) AS credit_notes,
       CAST(count(*) FILTER (WHERE is_credit_note) AS DOUBLE) / count(*) AS credit_note_ratio
FROM current_invoices GROUP BY 1
