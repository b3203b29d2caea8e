-- In-scope clients that cannot be invoiced in February 2025, first failing reason.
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
                          FROM typed WHERE account_number IS NOT NULL) WHERE rn = 1),
lines AS (SELECT DISTINCT * FROM usage_exports WHERE source_file = 'unattended_usage_2025-0.csv'),
per_org AS (SELECT organization_id, sum(coalesce(total_run_minutes, 0)) AS minutes FROM lines GROUP BY 1),
aruns AS (SELECT DISTINCT id, workspace_id, duration FROM assistant_runs
         WHERE started_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
per_ws AS (SELECT workspace_id, sum(CAST(ceil(duration / 60) AS BIGINT)) AS minutes FROM aruns GROUP BY 1),
cand AS (SELECT c.client_number, l.Id, l.PrimaryEmailAddr, l.seq
         FROM clients c JOIN ledger_customers l ON starts_with(l.FullyQualifiedName, trim(c.client_number))),
cust AS (SELECT client_number, arg_min(Id, seq) AS customer_id, arg_min_null(PrimaryEmailAddr, seq) AS addr
         FROM cand GROUP BY 1),
base AS (SELECT c.client_number, c.has_api_key,
   CAST(coalesce(o.minutes, 0) + coalesce(w.minutes, 0) AS BIGINT) AS billable_minutes,
   f.task_id, f.included_minutes, f.monthly_rate, f.consumption_rate, f.bill_day_value, f.billing_cc,
   f.lifetime_minutes, f.prior_field_id, f.lifetime_field_id,
   (svc IS NOT NULL AND NOT coalesce(svc_i >= 0 AND svc_i < coalesce(len(svc.type_config.options), 0), false))
    OR (typ IS NOT NULL AND NOT coalesce(typ_i >= 0 AND typ_i < coalesce(len(typ.type_config.options), 0), false)) AS bad_dropdown,
   CASE WHEN f.bill_day_value BETWEEN 1 AND 28 THEN DATE '2025-02-01' + (f.bill_day_value - 1) END AS txn,
   u.customer_id, u.addr
   FROM clients c
   LEFT JOIN per_org o ON o.organization_id = c.organization_id
   LEFT JOIN per_ws w ON w.workspace_id = c.workspace_id
   LEFT JOIN firsts f ON f.account_number = c.client_number
   LEFT JOIN cust u ON u.client_number = c.client_number),
outcome AS (SELECT *, CASE WHEN NOT coalesce(has_api_key, false) THEN 'no_api_key'
                       WHEN task_id IS NULL THEN 'no_contract'
                       WHEN bad_dropdown THEN 'bad_dropdown'
                       WHEN txn IS NULL THEN 'bad_bill_day'
                       WHEN customer_id IS NULL OR addr.Address IS NULL THEN 'no_customer' END AS reject_reason,
                   greatest(billable_minutes - included_minutes, 0) AS overage
            FROM base)
SELECT client_number, reject_reason AS reason FROM outcome WHERE reject_reason IS NOT NULL
