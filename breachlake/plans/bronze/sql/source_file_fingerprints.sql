SELECT
    file_id,
    dataset,
    file_name,
    sha256(csv_text) AS file_hash_sha256,
    left(sha256(csv_text), 16) AS short_hash,
    strlen(csv_text) AS file_size_bytes,
    count(*) OVER (PARTITION BY dataset, csv_text) AS copies,
    first_value(file_id) OVER (PARTITION BY dataset, csv_text ORDER BY delivered_at, file_id) AS first_file_id,
    file_id <> first_file_id AS is_repeat
FROM source_files
