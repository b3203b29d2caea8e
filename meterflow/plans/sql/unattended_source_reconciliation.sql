-- Usage-file minutes against step-metered minutes, November 2024 to February 2025.
WITH clients AS (SELECT * FROM tenant_registry WHERE regexp_full_match(trim(client_number), '[0-9]+') AND TRY_CAST(trim(client_number) AS BIGINT) BETWEEN 10001 AND 20029), steps AS (SELECT DISTINCT id, process_run_id, duration FROM step_runs WHERE duration IS NOT NULL),
per_run AS (SELECT process_run_id, sum(CAST(ceil(duration / 60) AS BIGINT)) AS minutes FROM steps GROUP BY 1),
metered AS (SELECT r.id AS run_id, r.workspace_id, r.process.id AS process_id, r.started_at,
                   CAST(coalesce(p.minutes, 0) AS BIGINT) AS minutes
            FROM (SELECT DISTINCT id, workspace_id, process, started_at FROM process_runs) r
            LEFT JOIN per_run p ON p.process_run_id = r.id),
months(month, file) AS (VALUES ('2024-11', 'unattended_usage_2024-10.csv'), ('2024-12', 'unattended_usage_2024-11.csv'),
                               ('2025-01', 'unattended_usage_2025-0.csv'), ('2025-02', 'unattended_usage_2025-1.csv')),
csv AS (SELECT l.organization_id, m.month, sum(coalesce(l.total_run_minutes, 0)) AS minutes
        FROM (SELECT DISTINCT * FROM usage_exports) l JOIN months m ON m.file = l.source_file GROUP BY ALL),
st AS (SELECT workspace_id, strftime(started_at AT TIME ZONE 'UTC', '%Y-%m') AS month, sum(minutes) AS minutes
       FROM metered WHERE started_at IS NOT NULL GROUP BY ALL)
SELECT c.client_number, m.month, CAST(coalesce(csv.minutes, 0) AS BIGINT) AS csv_minutes,
       CAST(coalesce(st.minutes, 0) AS BIGINT) AS step_minutes,
       CAST(coalesce(csv.minutes, 0) - coalesce(st.minutes, 0) AS BIGINT) AS difference
FROM clients c CROSS JOIN months m
LEFT JOIN csv ON csv.organization_id = c.organization_id AND csv.month = m.month
LEFT JOIN st ON st.workspace_id = c.workspace_id AND st.month = m.month
