-- uses: validated_transactions
SELECT *, total_rows - valid_rows AS invalid_rows, 100 * valid_rows / total_rows AS dq_score,
    100 * valid_rows < 95 * total_rows AS below_threshold
FROM (
    SELECT msg_ts::DATE AS ingest_date, count(*) AS total_rows, count(*) FILTER (is_valid) AS valid_rows
    FROM validated_transactions GROUP BY ALL
)
