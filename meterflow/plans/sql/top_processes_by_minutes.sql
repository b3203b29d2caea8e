-- Top five processes per workspace by minutes in December 2024.
WITH steps AS (SELECT DISTINCT id, process_run_id, duration FROM step_runs WHERE duration IS NOT NULL),
per_run AS (SELECT process_run_id, sum(CAST(ceil(duration / 60) AS BIGINT)) AS minutes FROM steps GROUP BY 1),
metered AS (SELECT r.id AS run_id, r.workspace_id, r.process.id AS process_id, r.started_at,
                   CAST(coalesce(p.minutes, 0) AS BIGINT) AS minutes
            FROM (SELECT DISTINCT id, workspace_id, process, started_at FROM process_runs) r
            LEFT JOIN per_run p ON p.process_run_id = r.id),
p AS (SELECT workspace_id, process_id, CAST(sum(minutes) AS BIGINT) AS minutes, CAST(count(*) AS BIGINT) AS runs
      FROM metered WHERE process_id IS NOT NULL
        AND started_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND started_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
      GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY workspace_id ORDER BY minutes DESC, process_id) AS INT) AS rank FROM p)
SELECT workspace_id, rank, process_id, runs, minutes FROM r WHERE rank <= 5
