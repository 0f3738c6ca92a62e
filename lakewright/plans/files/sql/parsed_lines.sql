-- Every data line of the three datasets and of the order drops, with its record as JSON unless it is corrupt.
WITH files AS (
    SELECT file_path, make_timestamp(epoch_us(modified_ts)) AS ingest_ts, dataset_id, separator,
        string_split_regex(regexp_replace(file_text, '^\x{feff}', ''), '\r?\n') AS lines
    FROM landing_files
    JOIN (VALUES
        ('orders', '.json', NULL), ('customers', '.csv', ','), ('inventory', '.csv', ';'), ('order_drops', '.csv', ',')
    ) AS datasets(dataset_id, suffix, separator)
        ON starts_with(file_path, dataset_id || '/') AND ends_with(file_path, suffix)
), numbered AS (
    SELECT * EXCLUDE (lines), generate_subscripts(lines, 1)::INTEGER AS line_no, unnest(lines) AS raw_line FROM files
), tokens AS (
    SELECT *, CASE separator
        WHEN ',' THEN regexp_extract_all(raw_line || ',', '("([^"]|"")*"|[^",][^,]*|),')
        WHEN ';' THEN regexp_extract_all(raw_line || ';', '("([^"]|"")*"|[^";][^;]*|);')
    END AS found
    FROM numbered
), cells AS (
    SELECT *, if(array_to_string(found, '') = raw_line || separator, [
        nullif(if(token[1] = '"', replace(token[2:-3], '""', '"'), left(token, -1)), '') FOR token IN found
    ], NULL) AS items
    FROM tokens
), named AS (
    SELECT *, first(items) OVER (PARTITION BY file_path ORDER BY line_no) AS names FROM cells
)
SELECT file_path AS source_file, line_no, dataset_id, raw_line, ingest_ts, (CASE
    WHEN separator IS NULL THEN if(json_valid(raw_line) AND regexp_matches(raw_line, '^\s*\{'), raw_line, NULL)
    WHEN len(items) = len(names) THEN to_json(map(names, items))::VARCHAR
END)::JSON AS record
FROM named WHERE raw_line != '' AND (separator IS NULL OR line_no > 1)
