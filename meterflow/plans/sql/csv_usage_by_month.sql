-- Minutes per organization and usage month over every landed usage file.
WITH lines AS (SELECT DISTINCT * FROM usage_exports),
labelled AS (SELECT *, strftime(make_date(CAST(regexp_extract(source_file, '(\d{4})-(\d{1,2})\.csv$', 1) AS INT), 1, 1)
                          + to_months(CAST(regexp_extract(source_file, '(\d{4})-(\d{1,2})\.csv$', 2) AS INT)), '%Y-%m') AS usage_month
             FROM lines)
SELECT organization_id, usage_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(DISTINCT process_id) AS BIGINT) AS processes,
       CAST(coalesce(sum(total_run_minutes), 0) AS BIGINT) AS total_minutes,
       CAST(coalesce(sum(on_demand_run_minutes), 0) AS BIGINT) AS on_demand_minutes
FROM labelled GROUP BY organization_id, usage_month
