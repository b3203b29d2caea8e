-- The whole registry with its declared columns.
SELECT client_number, organization_id, workspace_id, has_api_key FROM tenant_registry
