-- In-scope tenants and whether they can be metered.
WITH clients AS (SELECT * FROM tenant_registry WHERE regexp_full_match(trim(client_number), '[0-9]+') AND TRY_CAST(trim(client_number) AS BIGINT) BETWEEN 10001 AND 20029)
SELECT client_number, coalesce(has_api_key, false) AS credentialed,
       CASE WHEN coalesce(has_api_key, false) THEN NULL ELSE 'no_api_key' END AS reason
FROM clients
