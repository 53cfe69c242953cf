-- Landed payloads per kind.
SELECT CASE WHEN NOT json_valid(payload) THEN 'invalid'
            WHEN json_type(payload) = 'ARRAY' THEN 'list'
            WHEN json_type(payload) = 'OBJECT' THEN 'object' ELSE 'other' END AS kind,
       count(*) AS payloads
FROM bronze_files GROUP BY 1
