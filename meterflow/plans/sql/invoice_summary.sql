-- Count and totals per invoice day.
SELECT TxnDate AS txn_date, CAST(count(*) AS BIGINT) AS invoice_count,
       CAST(sum(coalesce(TotalAmt, 0)) AS DECIMAL(28,2)) AS total_all,
       CAST(count(*) FILTER (WHERE coalesce(TotalAmt, 0) <> 0 AND BillEmail.Address IS NOT NULL AND BillEmail.Address <> '') AS BIGINT) AS sent_count,
       CAST(coalesce(sum(coalesce(TotalAmt, 0)) FILTER (WHERE coalesce(TotalAmt, 0) <> 0 AND BillEmail.Address IS NOT NULL AND BillEmail.Address <> ''), 0) AS DECIMAL(28,2)) AS total_sent
FROM ledger_invoices GROUP BY TxnDate
