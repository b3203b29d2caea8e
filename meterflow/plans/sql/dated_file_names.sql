-- Usage file names, with and without '.csv', stamped with 2025-01-05 and 2025-01-05 13:04:09.
WITH f AS (SELECT DISTINCT source_file AS file_name FROM usage_exports),
n AS (SELECT file_name FROM f UNION SELECT regexp_replace(file_name, '^(.*)\.csv', '\1') FROM f)
SELECT file_name,
       CASE WHEN contains(file_name, '.') THEN regexp_replace(file_name, '\.([^.]*)$', '_2025-01-05.\1') ELSE file_name || '_2025-01-05' END AS dated,
       CASE WHEN contains(file_name, '.') THEN regexp_replace(file_name, '\.([^.]*)$', '_2025-01-05_13-04-09.\1') ELSE file_name || '_2025-01-05_13-04-09' END AS dated_time
FROM n
