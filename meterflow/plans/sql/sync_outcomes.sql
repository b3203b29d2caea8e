-- Synced, skipped and failed tenants over the whole registry.
WITH r AS (SELECT coalesce(has_api_key, false) AS keyed,
                  coalesce(has_api_key, false) AND (workspace_id IS NULL OR workspace_id NOT IN (SELECT workspace_id FROM workspace_info)) AS failed
           FROM tenant_registry)
SELECT CAST(count(*) FILTER (WHERE keyed AND NOT failed) AS BIGINT) AS synced,
       CAST(count(*) FILTER (WHERE NOT keyed) AS BIGINT) AS skipped,
       CAST(count(*) FILTER (WHERE failed) AS BIGINT) AS failed,
       count(*) FILTER (WHERE failed) = 0 AS success
FROM r
