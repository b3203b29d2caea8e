-- December 2024 pull requests per component of their changed files.
WITH prs AS (SELECT * FROM pull_requests WHERE state = 'closed' AND base = 'main' AND merged_at IS NOT NULL
             AND merged_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND merged_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'),
f AS (SELECT repo, number, title, unnest(changed_files) AS path FROM prs)
SELECT DISTINCT repo, split_part(regexp_replace(path, '^(src/|vendor/[^/]+/)', ''), '/', 1) AS component, number, title
FROM f
WHERE NOT (starts_with(path, 'docs/') OR starts_with(path, 'tests/') OR starts_with(path, 'config/')
           OR ends_with(path, '.md') OR ends_with(path, '.yaml') OR ends_with(path, '.yml'))
