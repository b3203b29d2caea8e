-- Invoices per customer and month by dispatch status (no exclusions), with amounts.
WITH s AS (SELECT CustomerRef.value AS customer_ref, strftime(TxnDate, '%Y-%m') AS month,
                  CAST(coalesce(TotalAmt, 0) AS DECIMAL(18,2)) AS amount,
                  CASE WHEN coalesce(TotalAmt, 0) = 0 THEN 'Zero Amount'
                       WHEN BillEmail IS NULL OR BillEmail.Address IS NULL OR trim(BillEmail.Address) = '' THEN 'Error: missing bill email'
                       ELSE 'Sent' END AS status
           FROM ledger_invoices)
SELECT customer_ref, month, CAST(count(*) AS BIGINT) AS invoices,
       CAST(count(*) FILTER (WHERE status = 'Sent') AS BIGINT) AS sent,
       CAST(count(*) FILTER (WHERE status = 'Excluded - Do Not Send') AS BIGINT) AS excluded,
       CAST(count(*) FILTER (WHERE status = 'Error: missing bill email') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'Zero Amount') AS BIGINT) AS zero_amount,
       CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       CAST(coalesce(sum(amount) FILTER (WHERE status = 'Sent'), 0) AS DECIMAL(28,2)) AS sent_amount
FROM s GROUP BY ALL
