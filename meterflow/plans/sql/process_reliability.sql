-- Failures of each unattended process per month, with the step that fails most.
WITH r AS (SELECT DISTINCT id, process.id AS process_id, process.name AS process_name, started_at, strftime(started_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
                  lower(state) = 'failed' AS failed FROM process_runs WHERE started_at IS NOT NULL),
s AS (SELECT DISTINCT * FROM step_runs),
m AS (SELECT process_run_id, sum(CAST(ceil(duration / 60) AS BIGINT)) AS minutes FROM s GROUP BY 1),
p AS (SELECT process_id, month, arg_max_null(process_name, (started_at, id)) AS process_name, count(*) AS runs, count(*) FILTER (failed) AS failed_runs,
             CAST(coalesce(sum(minutes), 0) AS BIGINT) AS minutes, CAST(coalesce(sum(minutes) FILTER (failed), 0) AS BIGINT) AS failed_minutes
      FROM r LEFT JOIN m ON m.process_run_id = r.id GROUP BY 1, 2),
f AS (SELECT process_id, month, step_name, count(*) AS n FROM r JOIN s ON s.process_run_id = r.id
      WHERE failed AND lower(s.state) = 'failed' GROUP BY 1, 2, 3
      QUALIFY row_number() OVER (PARTITION BY process_id, month ORDER BY n DESC, step_name) = 1)
SELECT p.process_id, p.month, process_name, runs, failed_runs, minutes, failed_minutes, f.step_name AS failing_step,
       coalesce(f.n, 0) AS failing_step_count
FROM p LEFT JOIN f ON f.process_id IS NOT DISTINCT FROM p.process_id AND f.month = p.month
