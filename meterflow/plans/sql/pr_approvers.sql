-- Approvers other than the author per December 2024 pull request.
WITH prs AS (SELECT * FROM pull_requests WHERE state = 'closed' AND base = 'main' AND merged_at IS NOT NULL
             AND merged_at >= TIMESTAMPTZ '2024-12-01 00:00:00+00' AND merged_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'), people AS (SELECT "user".login AS login, "user".name AS name FROM pull_requests
                UNION ALL SELECT "user".login, "user".name FROM pr_reviews),
names AS (SELECT login, coalesce(min(CASE WHEN name <> '' THEN name END), login) AS display_name
          FROM people WHERE login IS NOT NULL GROUP BY login),
appr AS (SELECT DISTINCT p.repo, p.number, r."user".login AS login
         FROM prs p JOIN pr_reviews r ON r.repo = p.repo AND r.number = p.number
         WHERE r.state = 'APPROVED' AND r."user".login IS NOT NULL AND r."user".login <> p."user".login),
a AS (SELECT repo, number, list(login ORDER BY login) AS logins, list(n.display_name ORDER BY login) AS names
      FROM appr JOIN names n USING (login) GROUP BY repo, number)
SELECT p.repo, p.number, coalesce(a.logins, []) AS approver_logins, coalesce(a.names, []) AS approver_names
FROM prs p LEFT JOIN a ON a.repo = p.repo AND a.number = p.number
