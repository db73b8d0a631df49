-- Every stored object: images and manifests with kind, hash folder and size in bytes.
SELECT path, 'image' AS kind, object_md5, regexp_extract(path, 'md5/([^/]{2})/', 1) AS folder, length
FROM image_objects
UNION ALL
SELECT path, 'manifest' AS kind, object_md5, regexp_extract(path, 'md5/([^/]{2})/', 1) AS folder, octet_length(encode(body))::BIGINT AS length
FROM manifest_objects
