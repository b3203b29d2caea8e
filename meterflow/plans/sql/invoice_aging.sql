-- Open invoice amounts per customer by days past due on 2025-02-15.
WITH lines AS (SELECT unnest(Line) AS l FROM ledger_payments WHERE TxnDate <= DATE '2025-02-15'),
paid AS (SELECT l.LinkedTxn.TxnId AS id, sum(l.Amount) AS paid FROM lines WHERE l.LinkedTxn.TxnType = 'Invoice' GROUP BY 1),
o AS (SELECT i.CustomerRef.value AS customer_id, coalesce(i.TotalAmt, 0) - coalesce(p.paid, 0) AS open,
             DATE '2025-02-15' - coalesce(i.DueDate, i.TxnDate) AS days,
             coalesce(trim(i.BillEmail.Address), '') <> '' AS sent
      FROM ledger_invoices i LEFT JOIN paid p ON p.id = i.Id WHERE i.TxnDate <= DATE '2025-02-15'),
a AS (SELECT customer_id, count(*) AS open_invoices, sum(open) FILTER (days <= 0) AS d0, sum(open) FILTER (days BETWEEN 1 AND 30) AS d1,
             sum(open) FILTER (days BETWEEN 31 AND 60) AS d31, sum(open) FILTER (days BETWEEN 61 AND 90) AS d61,
             sum(open) FILTER (days > 90) AS d91, sum(open) AS total_open, sum(open) FILTER (NOT sent) AS unsent
      FROM o WHERE open > 0 GROUP BY 1)
SELECT a.customer_id, c.FullyQualifiedName AS customer_name, open_invoices, CAST(coalesce(d0, 0) AS DECIMAL(28,2)) AS not_due,
       CAST(coalesce(d1, 0) AS DECIMAL(28,2)) AS days_1_30, CAST(coalesce(d31, 0) AS DECIMAL(28,2)) AS days_31_60,
       CAST(coalesce(d61, 0) AS DECIMAL(28,2)) AS days_61_90, CAST(coalesce(d91, 0) AS DECIMAL(28,2)) AS days_over_90,
       CAST(total_open AS DECIMAL(28,2)) AS total_open, CAST(coalesce(unsent, 0) AS DECIMAL(28,2)) AS unsent_open
FROM a LEFT JOIN ledger_customers c ON c.Id = a.customer_id
