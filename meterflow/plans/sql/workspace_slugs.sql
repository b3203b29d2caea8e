-- First path segment of each workspace URL.
SELECT workspace_id, url, coalesce(split_part(regexp_replace(regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+([^?#]*)', 1), '^/+|/+$', '', 'g'), '/', 1), '') AS workspace_text_id FROM workspace_info
