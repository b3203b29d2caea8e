-- Pull requests merged into main during December 2024.
WITH prs AS (SELECT * FROM pull_requests WHERE state = 'closed' AND base = 'main' AND merged_at IS NOT NULL
             AND merged_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND merged_at < TIMESTAMPTZ '2025-01-01 00:00:00+00')
SELECT repo, number, title, "user".login AS author_login, merged_at, seq FROM prs
