-- Options of every field with an option list; the lowest-seq task wins on conflicts.
WITH f AS (SELECT seq, unnest(custom_fields) AS f FROM crm_tasks),
o AS (SELECT seq, f.id AS field_id, f.name AS field_name,
             unnest(f.type_config.options) AS o, unnest(range(len(f.type_config.options))) AS position
      FROM f WHERE f.type_config.options IS NOT NULL),
flat AS (SELECT seq, field_id, field_name, o.id AS option_id, CAST(position AS INT) AS position,
                coalesce(o.label, o.name) AS option_name FROM o)
SELECT field_id, field_name, option_id, position, option_name FROM (
  SELECT *, row_number() OVER (PARTITION BY field_id, option_id ORDER BY seq, position) AS rn FROM flat) WHERE rn = 1
