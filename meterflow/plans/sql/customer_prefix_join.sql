-- First ledger customer whose name starts with the client number.
WITH clients AS (SELECT * FROM tenant_registry WHERE regexp_full_match(trim(client_number), '[0-9]+') AND TRY_CAST(trim(client_number) AS BIGINT) BETWEEN 10001 AND 20029),
cand AS (SELECT c.client_number, l.Id, l.FullyQualifiedName, l.PrimaryEmailAddr, l.seq
         FROM clients c JOIN ledger_customers l ON starts_with(l.FullyQualifiedName, trim(c.client_number))),
agg AS (SELECT client_number, count(*) AS match_count,
               arg_min(Id, seq) AS customer_id, arg_min(FullyQualifiedName, seq) AS customer_name,
               arg_min_null(PrimaryEmailAddr, seq) AS addr
        FROM cand GROUP BY client_number)
SELECT c.client_number, CAST(coalesce(a.match_count, 0) AS BIGINT) AS match_count, a.customer_id,
       a.customer_name, a.addr.Address AS email,
       CASE WHEN a.customer_id IS NULL THEN 'no_customer' WHEN a.addr.Address IS NULL THEN 'no_email' END AS reason
FROM clients c LEFT JOIN agg a ON a.client_number = c.client_number
