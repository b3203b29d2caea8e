-- Bounds and labels for each month in which an assistant run started.
WITH r AS (SELECT DISTINCT CAST(date_trunc('month', started_at AT TIME ZONE 'UTC') AS DATE) AS ref_date
           FROM assistant_runs WHERE started_at IS NOT NULL)
SELECT ref_date, ref_date AS current_start, CAST(ref_date + INTERVAL 1 MONTH AS DATE) AS current_end,
       CAST(ref_date - INTERVAL 1 MONTH AS DATE) AS prior_start, ref_date AS prior_end,
       year(ref_date) || '-' || (month(ref_date) - 1) AS file_label,
       year(ref_date) || '-' || month(ref_date) AS report_label,
       strftime(ref_date, '%Y-%m') AS minutes_label
FROM r
