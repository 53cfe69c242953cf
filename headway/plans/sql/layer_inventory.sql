-- Status, file count and size of the bronze (*.json) and gold (*.parquet) layers.
WITH wanted(layer, pattern, ord) AS (VALUES ('bronze', '*.json', 0), ('gold', '*.parquet', 1)),
f AS (
  SELECT w.layer, count(l.path) AS files, coalesce(sum(l.length), 0) AS bytes
  FROM wanted w LEFT JOIN layer_files l
    ON NOT l.is_dir AND starts_with(l.path, '/data/' || w.layer || '/')
       AND regexp_extract(l.path, '[^/]*$') GLOB w.pattern
       AND NOT starts_with(regexp_extract(l.path, '[^/]*$'), '.')
       AND NOT starts_with(regexp_extract(l.path, '[^/]*$'), '_')
  GROUP BY w.layer),
d AS (SELECT w.layer, count(l.path) > 0 AS present
      FROM wanted w LEFT JOIN layer_files l ON l.is_dir AND l.path = '/data/' || w.layer GROUP BY w.layer)
SELECT w.layer,
       CASE WHEN NOT d.present THEN 'missing' WHEN f.files = 0 THEN 'empty' ELSE 'present' END AS status,
       CAST(f.files AS BIGINT) AS files, CAST(f.bytes AS BIGINT) AS bytes, CAST(f.bytes AS DOUBLE) / 1048576 AS mb
FROM wanted w JOIN f USING (layer) JOIN d USING (layer)
