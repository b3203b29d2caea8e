-- Run process names resolved against the 2025-02-03 catalog, exactly and by literal prefix.
WITH cat AS (SELECT DISTINCT workspace_id, id, name FROM process_listings
             WHERE snapshot_at = TIMESTAMPTZ '2025-02-03 06:00:00+00' AND name IS NOT NULL),
req AS (SELECT DISTINCT workspace_id, process.name AS name FROM process_runs WHERE process.name IS NOT NULL),
modes(mode) AS (VALUES ('exact'), ('prefix')),
m AS (SELECT r.workspace_id, r.name, mo.mode, count(DISTINCT c.id) AS n, min(c.id) AS sole_id
      FROM req r CROSS JOIN modes mo
      LEFT JOIN cat c ON c.workspace_id = r.workspace_id
       AND ((mo.mode = 'exact' AND c.name = r.name) OR (mo.mode = 'prefix' AND starts_with(c.name, r.name)))
      GROUP BY ALL)
SELECT workspace_id, name, mode, CASE WHEN n = 1 THEN 'found' WHEN n = 0 THEN 'missing' ELSE 'ambiguous' END AS status,
       CAST(n AS BIGINT) AS candidates, CASE WHEN n = 1 THEN sole_id END AS matched_id
FROM m
