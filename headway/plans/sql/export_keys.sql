-- Object keys of the files to export on today's UTC date.
SELECT path, 'gold/' || strftime(CAST(timezone('UTC', now()) AS DATE), '%Y/%m/%d') || '/' || regexp_extract(path, '[^/]*$') AS object_key
FROM layer_files
WHERE NOT is_dir AND regexp_extract(path, '[^/]*$') GLOB 'transformed_*.json'
