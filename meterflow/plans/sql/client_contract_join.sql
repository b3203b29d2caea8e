-- In-scope clients with the terms of their first CRM task, or defaults.
WITH clients AS (SELECT * FROM tenant_registry WHERE regexp_full_match(trim(client_number), '[0-9]+') AND TRY_CAST(trim(client_number) AS BIGINT) BETWEEN 10001 AND 20029), fields AS (SELECT id AS task_id, seq, custom_fields AS f FROM crm_tasks),
lastf AS (SELECT task_id, seq,
  list_filter(f, lambda x: x.name = 'Account #')[-1] AS acct,
  list_filter(f, lambda x: x.name = 'Robocorp Lifetime')[-1] AS life,
  list_filter(f, lambda x: x.name = 'Robocorp Prior Month')[-1] AS prior,
  list_filter(f, lambda x: x.name = 'Rate')[-1] AS rate,
  list_filter(f, lambda x: x.name = 'Included Consumption')[-1] AS incl,
  list_filter(f, lambda x: x.name = 'Consumption Rate')[-1] AS crate,
  list_filter(f, lambda x: x.name = 'Day to Bill')[-1] AS bday,
  list_filter(f, lambda x: x.name = 'Billing CC')[-1] AS cc,
  list_filter(f, lambda x: x.name = 'Service Type')[-1] AS svc,
  list_filter(f, lambda x: x.name = 'Type')[-1] AS typ
  FROM fields),
typed AS (SELECT task_id, seq, acct.value AS account_number,
  CASE WHEN regexp_full_match(life.value, '-?[0-9]+') THEN CAST(life.value AS BIGINT) ELSE 0 END AS lifetime_minutes,
  CASE WHEN regexp_full_match(rate.value, '-?[0-9]+') THEN CAST(rate.value AS BIGINT) ELSE 0 END AS monthly_rate,
  CASE WHEN regexp_full_match(incl.value, '-?[0-9]+') THEN CAST(incl.value AS BIGINT) ELSE 0 END AS included_minutes,
  CAST(CASE WHEN crate IS NULL THEN 0.50 ELSE coalesce(TRY_CAST(crate.value AS DECIMAL(18,4)), 0) END AS DECIMAL(18,4)) AS consumption_rate,
  CASE WHEN regexp_full_match(bday.value, '-?[0-9]+') THEN CAST(bday.value AS INT) END AS bill_day_value,
  cc.value AS billing_cc, prior.id AS prior_field_id, life.id AS lifetime_field_id,
  svc, typ,
  CASE WHEN regexp_full_match(svc.value, '-?[0-9]+') THEN CAST(svc.value AS BIGINT) END AS svc_i,
  CASE WHEN regexp_full_match(typ.value, '-?[0-9]+') THEN CAST(typ.value AS BIGINT) END AS typ_i
  FROM lastf),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY seq) AS rn,
                          count(*) OVER (PARTITION BY account_number) AS task_count
                          FROM typed WHERE account_number IS NOT NULL) WHERE rn = 1)
SELECT c.client_number, f.task_id IS NOT NULL AS matched, f.task_id,
       CAST(coalesce(f.monthly_rate, 0) AS BIGINT) AS monthly_rate,
       CAST(coalesce(f.included_minutes, 0) AS BIGINT) AS included_minutes,
       CAST(coalesce(f.consumption_rate, 0.50) AS DECIMAL(18,4)) AS consumption_rate,
       CAST(coalesce(f.bill_day_value, 0) AS INT) AS bill_day
FROM clients c LEFT JOIN firsts f ON f.account_number = c.client_number
