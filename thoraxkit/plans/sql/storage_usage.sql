-- Objects and bytes per two-character hash folder and overall.
SELECT regexp_extract(path, 'md5/([^/]{2})/', 1) AS folder,
       count(*) AS objects, sum(length) AS bytes, sum(length) / 1048576.0 AS mib
FROM image_objects
GROUP BY ROLLUP (regexp_extract(path, 'md5/([^/]{2})/', 1))
