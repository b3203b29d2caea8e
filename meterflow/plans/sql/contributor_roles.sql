-- Authors and approvers per repository in December 2024.
WITH prs AS (SELECT * FROM pull_requests WHERE state = 'closed' AND base = 'main' AND merged_at IS NOT NULL
             AND merged_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND merged_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'), people AS (SELECT "user".login AS login, "user".name AS name FROM pull_requests
                UNION ALL SELECT "user".login, "user".name FROM pr_reviews),
names AS (SELECT login, coalesce(min(CASE WHEN name <> '' THEN name END), login) AS display_name
          FROM people WHERE login IS NOT NULL GROUP BY login),
appr AS (SELECT DISTINCT p.repo, p.number, r."user".login AS login
         FROM prs p JOIN pr_reviews r ON r.repo = p.repo AND r.number = p.number
         WHERE r.state = 'APPROVED' AND r."user".login IS NOT NULL AND r."user".login <> p."user".login),
p AS (SELECT repo, "user".login AS login, true AS a, false AS r FROM prs
      UNION ALL SELECT repo, login, false, true FROM appr),
g AS (SELECT repo, login, bool_or(a) AS a, bool_or(r) AS r FROM p GROUP BY ALL)
SELECT g.repo, g.login, coalesce(n.display_name, g.login) AS display_name,
       CASE WHEN a AND r THEN '(A/R)' WHEN a THEN '(A)' ELSE '(R)' END AS role
FROM g LEFT JOIN names n ON n.login = g.login
