-- Dimension before 2025-01-27 upserted with that sync's rows.
WITH creds AS (SELECT workspace_id, min(client_number) AS client_number FROM tenant_registry
          WHERE coalesce(has_api_key, false) AND workspace_id IS NOT NULL GROUP BY 1),
attrs AS (SELECT workspace_id, coalesce(name, '') AS workspace_name, coalesce(organization.name, '') AS client_name,
                 coalesce(split_part(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+([^?#]*)', 1), '^/+|/+$', '', 'g'), '/', 1), '') AS workspace_text_id FROM workspace_info),
enriched AS (SELECT l.seq, l.snapshot_at, l.kind, l.id AS process_id, l.name AS process_name, l.workspace_id,
                    coalesce(a.workspace_text_id, '') AS workspace_text_id, coalesce(a.workspace_name, '') AS workspace_name,
                    c.client_number, coalesce(a.client_name, '') AS client_name
             FROM process_listings l JOIN creds c ON c.workspace_id = l.workspace_id
             LEFT JOIN attrs a ON a.workspace_id = l.workspace_id),
t AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY process_id ORDER BY snapshot_at DESC, seq DESC) AS rn
                     FROM enriched WHERE snapshot_at < TIMESTAMPTZ '2025-01-27 06:00:00+00') WHERE rn = 1),
s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY process_id ORDER BY seq DESC) AS rn
                     FROM enriched WHERE snapshot_at = TIMESTAMPTZ '2025-01-27 06:00:00+00') WHERE rn = 1)
SELECT process_id, process_name, workspace_id, workspace_text_id, workspace_name, client_number, client_name,
       snapshot_at AS last_synced_at
FROM t WHERE process_id NOT IN (SELECT process_id FROM s)
UNION ALL
SELECT process_id, process_name, workspace_id, workspace_text_id, workspace_name, client_number, client_name,
       TIMESTAMPTZ '2025-01-27 06:00:00+00'
FROM s
