-- uses: line_fields
WITH file_columns AS (
    SELECT dataset_id, source_file, name, arg_min(kind, line_no) AS kind,
        dense_rank() OVER (PARTITION BY dataset_id ORDER BY ingest_ts, source_file) AS place
    FROM line_fields GROUP BY dataset_id, ingest_ts, source_file, name
), before_file AS (
    SELECT later.dataset_id, later.source_file, name, arg_min(kind, earlier.place) AS old_type
    FROM (SELECT DISTINCT dataset_id, source_file, place FROM file_columns) AS later
    JOIN file_columns AS earlier ON earlier.dataset_id = later.dataset_id AND earlier.place < later.place
    GROUP BY ALL
)
SELECT source_file, name AS column_name, dataset_id,
    CASE WHEN old_type IS NULL THEN 'added' WHEN kind IS NULL THEN 'dropped' ELSE 'retyped' END AS change_kind,
    old_type, kind AS new_type
FROM before_file FULL JOIN (SELECT * FROM file_columns WHERE place > 1) USING (dataset_id, source_file, name)
WHERE old_type IS DISTINCT FROM kind
