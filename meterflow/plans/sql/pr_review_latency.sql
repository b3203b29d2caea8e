-- Hours from the first non-author review to merge, per repository and merge month.
WITH prs AS (SELECT repo, number, merged_at, "user".login AS author FROM pull_requests
             WHERE state = 'closed' AND base = 'main' AND merged_at IS NOT NULL),
f AS (SELECT p.repo, p.number, min(r.submitted_at) AS first_review
      FROM prs p JOIN pr_reviews r ON r.repo = p.repo AND r.number = p.number
      WHERE r.submitted_at IS NOT NULL AND r."user".login IS NOT NULL AND r."user".login <> p.author
        AND r.submitted_at <= p.merged_at
      GROUP BY ALL),
t AS (SELECT p.repo, strftime(p.merged_at AT TIME ZONE 'UTC', '%Y-%m') AS month,
             (epoch_us(p.merged_at) - epoch_us(f.first_review)) / 3600000000.0 AS hours
      FROM prs p LEFT JOIN f ON f.repo = p.repo AND f.number = p.number)
SELECT repo, month, CAST(count(*) AS BIGINT) AS merged_prs, CAST(count(hours) AS BIGINT) AS reviewed_prs,
       CAST(quantile_disc(hours, 0.5) AS DOUBLE) AS p50_hours, CAST(quantile_disc(hours, 0.95) AS DOUBLE) AS p95_hours
FROM t GROUP BY ALL
