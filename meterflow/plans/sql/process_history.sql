-- Versions of each listed process of a credentialed tenant, with their periods of validity.
WITH counted AS (SELECT * FROM process_listings l
  WHERE workspace_id IN (SELECT workspace_id FROM tenant_registry WHERE has_api_key AND workspace_id IS NOT NULL)
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_at ORDER BY seq DESC) = 1),
compared AS (SELECT *, lag(seq) OVER w IS NULL OR name IS DISTINCT FROM lag(name) OVER w OR kind IS DISTINCT FROM lag(kind) OVER w
               OR workspace_id IS DISTINCT FROM lag(workspace_id) OVER w AS starts
             FROM counted WINDOW w AS (PARTITION BY id ORDER BY snapshot_at))
SELECT id AS process_id, CAST(row_number() OVER w AS INT) AS version, name AS process_name, kind, workspace_id,
       snapshot_at AS valid_from, lead(snapshot_at) OVER w AS valid_to
FROM compared WHERE starts WINDOW w AS (PARTITION BY id ORDER BY snapshot_at)
