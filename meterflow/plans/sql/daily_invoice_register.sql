-- Register rows of 2025-01-15.
SELECT Id AS id, coalesce(DocNumber, 'N/A') AS invoice_num, coalesce(CustomerRef.name, 'Unknown') AS name,
       coalesce(strftime(TxnDate, '%Y-%m-%d'), '') AS invoice_date, coalesce(strftime(DueDate, '%Y-%m-%d'), '') AS invoice_due,
       CAST(coalesce(TotalAmt, 0) AS DECIMAL(18,2)) AS amount, 'Not Sent' AS status
FROM ledger_invoices WHERE TxnDate = DATE '2025-01-15'
