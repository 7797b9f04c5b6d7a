SELECT appid
FROM id_manifests
WHERE manifest = 'all' AND 'databucket/' || appid || '.json' NOT IN (SELECT file_path FROM bucket_files)
