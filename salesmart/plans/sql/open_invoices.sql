-- uses: current_invoices, current_invoice_lines, current_customer_payments
SELECT i.invoice_id, i.invoice_date, i.bill_to_customer_id,
       coalesce((SELECT sum(extended_price) FROM current_invoice_lines l WHERE l.invoice_id = i.invoice_id), 0)
       - coalesce((SELECT sum(amount) FROM current_customer_payments p WHERE p.invoice_id = i.invoice_id), 0) AS open_value
FROM current_invoices i
