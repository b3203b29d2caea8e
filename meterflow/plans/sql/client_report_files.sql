-- The sheets of each client's usage report for reference date 2025-01-01, with their lines and minutes.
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
months AS (SELECT client_number, max(strftime(run_date, '%Y-%m')) AS latest FROM detail GROUP BY 1),
sheets AS (
  SELECT client_number, 'Run Data' AS sheet, count(*) AS rows, sum(runtime) AS minutes FROM detail GROUP BY 1
  UNION ALL
  SELECT client_number, 'Usage Pivot', count(DISTINCT coalesce(process, '(unnamed)')) + 1, sum(runtime) FROM detail GROUP BY 1
  UNION ALL
  SELECT client_number, 'Two Month Run Compare', count(DISTINCT day(run_date)), sum(runtime) FROM detail GROUP BY 1
  UNION ALL
  SELECT client_number, 'Overage Calculation', 5, sum(runtime) FROM detail JOIN months USING (client_number)
  WHERE strftime(run_date, '%Y-%m') = latest GROUP BY 1 HAVING sum(runtime) > 0)
SELECT client_number, sheet, client_number || '_runtime_report_2025-01' AS report_name,
       CAST(rows AS BIGINT) AS rows, CAST(minutes AS BIGINT) AS minutes
FROM sheets
