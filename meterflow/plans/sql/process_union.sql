-- The 2025-01-27 sync's rows of credentialed workspaces, processes before assistants.
WITH creds AS (SELECT workspace_id, min(client_number) AS client_number FROM tenant_registry
          WHERE coalesce(has_api_key, false) AND workspace_id IS NOT NULL GROUP BY 1),
attrs AS (SELECT workspace_id, coalesce(name, '') AS workspace_name, coalesce(organization.name, '') AS client_name,
                 coalesce(split_part(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+([^?#]*)', 1), '^/+|/+$', '', 'g'), '/', 1), '') AS workspace_text_id FROM workspace_info),
enriched AS (SELECT l.seq, l.snapshot_at, l.kind, l.id AS process_id, l.name AS process_name, l.workspace_id,
                    coalesce(a.workspace_text_id, '') AS workspace_text_id, coalesce(a.workspace_name, '') AS workspace_name,
                    c.client_number, coalesce(a.client_name, '') AS client_name
             FROM process_listings l JOIN creds c ON c.workspace_id = l.workspace_id
             LEFT JOIN attrs a ON a.workspace_id = l.workspace_id)
SELECT seq, process_id, process_name, workspace_id, CAST(CASE kind WHEN 'process' THEN 1 WHEN 'assistant' THEN 2 END AS INT) AS source_rank,
       CAST(row_number() OVER (ORDER BY workspace_id, CASE kind WHEN 'process' THEN 1 WHEN 'assistant' THEN 2 END, seq) AS BIGINT) AS ord
FROM enriched WHERE snapshot_at = TIMESTAMPTZ '2025-01-27 06:00:00+00'
