-- The 2025-01-15 register with dispatch status and no exclusions.
SELECT Id AS id, coalesce(DocNumber, 'N/A') AS invoice_num, coalesce(CustomerRef.name, 'Unknown') AS name,
       TxnDate AS invoice_date, DueDate AS invoice_due, CAST(coalesce(TotalAmt, 0) AS DECIMAL(18,2)) AS amount,
       CASE WHEN coalesce(TotalAmt, 0) = 0 THEN 'Zero Amount'
            WHEN BillEmail IS NULL OR BillEmail.Address IS NULL OR trim(BillEmail.Address) = '' THEN 'Error: missing bill email'
            ELSE 'Sent' END AS status
FROM ledger_invoices WHERE TxnDate = DATE '2025-01-15'
