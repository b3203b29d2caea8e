-- Invoiced minutes against the report's latest-month total.
WITH clients AS (SELECT * FROM tenant_registry WHERE regexp_full_match(trim(client_number), '[0-9]+') AND TRY_CAST(trim(client_number) AS BIGINT) BETWEEN 10001 AND 20029),
steps AS (SELECT DISTINCT id, process_run_id, duration FROM step_runs WHERE duration IS NOT NULL),
per_run AS (SELECT process_run_id, sum(CAST(ceil(duration / 60) AS BIGINT)) AS minutes FROM steps GROUP BY 1),
pruns AS (SELECT DISTINCT id, workspace_id, process.name AS process, started_at FROM process_runs
          WHERE started_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2025-02-01 00:00:00+00'),
aruns AS (SELECT DISTINCT id, workspace_id, assistant.name AS process, started_at, duration FROM assistant_runs
          WHERE started_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
            AND duration IS NOT NULL),
runs AS (SELECT 'unattended' AS source, r.id AS run_id, r.workspace_id, r.process,
                CAST(r.started_at AT TIME ZONE 'UTC' AS DATE) AS run_date, CAST(coalesce(p.minutes, 0) AS BIGINT) AS runtime
         FROM pruns r LEFT JOIN per_run p ON p.process_run_id = r.id
         UNION ALL
         SELECT 'assistant', id, workspace_id, process, CAST(started_at AT TIME ZONE 'UTC' AS DATE),
                CAST(ceil(duration / 60) AS BIGINT) FROM aruns),
detail AS (SELECT c.client_number, r.source, r.run_id, r.process, r.run_date, r.runtime
           FROM clients c JOIN runs r ON r.workspace_id = c.workspace_id),
lines AS (SELECT DISTINCT * FROM usage_exports WHERE source_file = 'unattended_usage_2025-0.csv'),
per_org AS (SELECT organization_id, sum(coalesce(total_run_minutes, 0)) AS minutes FROM lines GROUP BY 1),
per_ws AS (SELECT workspace_id, sum(CAST(ceil(duration / 60) AS BIGINT)) AS minutes FROM aruns GROUP BY 1),
inv AS (SELECT c.client_number, CAST(coalesce(o.minutes, 0) + coalesce(w.minutes, 0) AS BIGINT) AS invoiced_minutes
        FROM clients c LEFT JOIN per_org o ON o.organization_id = c.organization_id
        LEFT JOIN per_ws w ON w.workspace_id = c.workspace_id),
t AS (SELECT client_number, strftime(run_date, '%Y-%m') AS month, CAST(sum(runtime) AS BIGINT) AS total FROM detail GROUP BY ALL),
latest AS (SELECT * FROM t WHERE month = (SELECT max(month) FROM t t2 WHERE t2.client_number = t.client_number))
SELECT i.client_number, i.invoiced_minutes, l.month AS report_month, CAST(coalesce(l.total, 0) AS BIGINT) AS report_minutes,
       CAST(i.invoiced_minutes - coalesce(l.total, 0) AS BIGINT) AS difference
FROM inv i LEFT JOIN latest l ON l.client_number = i.client_number
