-- Next month's billable minutes per in-scope client from a least-squares line over Dec 2024 - Feb 2025.
WITH clients AS (SELECT * FROM tenant_registry WHERE regexp_full_match(trim(client_number), '[0-9]+')
                 AND TRY_CAST(trim(client_number) AS BIGINT) BETWEEN 10001 AND 20029),
fields AS (SELECT id AS task_id, seq, custom_fields AS f FROM crm_tasks),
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
periods(x, file, lo, hi) AS (VALUES
  (0.0, 'unattended_usage_2024-11.csv', TIMESTAMPTZ '2024-11-01 00:00:00+00', TIMESTAMPTZ '2024-12-01 00:00:00+00'),
  (1.0, 'unattended_usage_2025-0.csv', TIMESTAMPTZ '2024-12-01 00:00:00+00', TIMESTAMPTZ '2025-01-01 00:00:00+00'),
  (2.0, 'unattended_usage_2025-1.csv', TIMESTAMPTZ '2025-01-01 00:00:00+00', TIMESTAMPTZ '2025-02-01 00:00:00+00')),
csv AS (SELECT p.x, l.organization_id, sum(coalesce(l.total_run_minutes, 0)) AS m
        FROM (SELECT DISTINCT * FROM usage_exports) l JOIN periods p ON p.file = l.source_file GROUP BY ALL),
asst AS (SELECT p.x, r.workspace_id, sum(CAST(ceil(r.duration / 60) AS BIGINT)) AS m
         FROM (SELECT DISTINCT id, workspace_id, started_at, duration FROM assistant_runs) r
         JOIN periods p ON r.started_at >= p.lo AND r.started_at < p.hi GROUP BY ALL),
pts AS (SELECT c.client_number, p.x, CAST(coalesce(csv.m, 0) + coalesce(a.m, 0) AS DOUBLE) AS y
        FROM clients c CROSS JOIN periods p
        LEFT JOIN csv ON csv.organization_id = c.organization_id AND csv.x = p.x
        LEFT JOIN asst a ON a.workspace_id = c.workspace_id AND a.x = p.x),
fit AS (SELECT client_number, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icpt, avg(y) AS mean FROM pts GROUP BY 1),
f AS (SELECT fit.client_number, round(slope, 4) AS trend_per_month,
             CAST(round(greatest(coalesce(icpt + slope * 3, mean), 0)) AS BIGINT) AS forecast_minutes,
             CAST(coalesce(t.included_minutes, 0) AS BIGINT) AS included_minutes,
             CAST(coalesce(t.consumption_rate, 0.50) AS DECIMAL(18,4)) AS rate
      FROM fit LEFT JOIN firsts t ON t.account_number = fit.client_number)
SELECT client_number, trend_per_month, forecast_minutes, included_minutes,
       CAST(greatest(forecast_minutes - included_minutes, 0) AS BIGINT) AS expected_overage_minutes,
       CAST(round(greatest(forecast_minutes - included_minutes, 0) * rate, 2) AS DECIMAL(18,2)) AS expected_overage_cost
FROM f
