-- Billing terms that changed between neighbouring CRM snapshots: every account is compared over every pair of snapshots.
WITH lastf AS (SELECT snapshot_at, seq,
  list_filter(custom_fields, lambda x: x.name = 'Account #')[-1].value AS account_number,
  list_filter(custom_fields, lambda x: x.name = 'Rate')[-1].value AS rate,
  list_filter(custom_fields, lambda x: x.name = 'Included Consumption')[-1].value AS incl,
  list_filter(custom_fields, lambda x: x.name = 'Consumption Rate')[-1] AS crate,
  list_filter(custom_fields, lambda x: x.name = 'Day to Bill')[-1].value AS bday
  FROM crm_task_snapshots),
firsts AS (SELECT snapshot_at, account_number,
  CASE WHEN regexp_full_match(rate, '-?[0-9]+') THEN CAST(rate AS BIGINT) ELSE 0 END AS monthly_rate,
  CASE WHEN regexp_full_match(incl, '-?[0-9]+') THEN CAST(incl AS BIGINT) ELSE 0 END AS included_minutes,
  CASE WHEN crate IS NULL THEN 0.50 ELSE coalesce(TRY_CAST(crate.value AS DECIMAL(18,4)), 0) END AS consumption_rate,
  CASE WHEN regexp_full_match(bday, '-?[0-9]+') THEN CAST(bday AS INT) ELSE 0 END AS bill_day
  FROM lastf WHERE account_number IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY snapshot_at, account_number ORDER BY seq) = 1),
flat AS (SELECT snapshot_at, account_number, unnest(['monthly_rate', 'included_minutes', 'consumption_rate', 'bill_day']) AS term,
  unnest([CAST(monthly_rate AS DECIMAL(24,4)), CAST(included_minutes AS DECIMAL(24,4)), CAST(consumption_rate AS DECIMAL(24,4)), CAST(bill_day AS DECIMAL(24,4))]) AS v
  FROM firsts),
pairs AS (SELECT snapshot_at AS changed_at, lag(snapshot_at) OVER (ORDER BY snapshot_at) AS previous_at FROM (SELECT DISTINCT snapshot_at FROM crm_task_snapshots)),
cells AS (SELECT DISTINCT account_number, term, changed_at, previous_at FROM flat, pairs WHERE previous_at IS NOT NULL)
SELECT c.account_number, c.changed_at, c.term, c.previous_at, o.v AS old_value, n.v AS new_value
FROM cells c
LEFT JOIN flat o ON o.account_number = c.account_number AND o.term = c.term AND o.snapshot_at = c.previous_at
LEFT JOIN flat n ON n.account_number = c.account_number AND n.term = c.term AND n.snapshot_at = c.changed_at
WHERE o.v IS DISTINCT FROM n.v
