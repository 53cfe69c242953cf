-- Files below /data/bronze whose base name is not hidden.
SELECT path, length FROM layer_files
WHERE NOT is_dir AND starts_with(path, '/data/bronze/')
  AND NOT starts_with(regexp_extract(path, '[^/]*$'), '.') AND NOT starts_with(regexp_extract(path, '[^/]*$'), '_')
