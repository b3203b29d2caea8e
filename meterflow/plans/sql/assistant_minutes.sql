-- Assistant minutes per workspace for December 2024 (reference date 2025-01-01).
WITH runs AS (SELECT DISTINCT id, workspace_id, duration FROM assistant_runs
              WHERE started_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT workspace_id, CAST(count(duration) AS BIGINT) AS runs,
       CAST(coalesce(sum(CAST(ceil(duration / 60) AS BIGINT)), 0) AS BIGINT) AS minutes
FROM runs GROUP BY workspace_id
