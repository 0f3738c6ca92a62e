-- The standard fields of every document, once from its embedded text and once from its scan.
WITH texts AS (
    SELECT file_path, method, len(pages) AS page_count,
        array_to_string([coalesce(page, '') FOR page IN pages], chr(10)) AS body
    FROM (
        SELECT file_path, unnest(['TEXT', 'OCR']) AS method, unnest([page_texts, scan_texts]) AS pages FROM invoice_files
    )
    WHERE pages IS NOT NULL
)
SELECT file_path, method, page_count::INTEGER AS page_count,
    regexp_extract_all(body, '(?i)invoice[ \t]*(?:no\.?|number|#)[ \t]*[:-]?[ \t]*([a-z0-9-]+)', 1)[1] AS invoice_number,
    regexp_extract_all(body, '(?i)invoice[ \t]*date[ \t]*[:-]?[ \t]*(\d\d?[/-]\d\d?[/-]\d{2,4})', 1)[1] AS invoice_date,
    regexp_extract_all(body, '(?i)due[ \t]*date[ \t]*[:-]?[ \t]*(\d\d?[/-]\d\d?[/-]\d{2,4})', 1)[1] AS due_date,
    trim(regexp_extract_all(body, '(?i)(?:from|vendor)[ \t]*[:-]?[ \t]*([a-z &,.]+)(?:[\r\n]|$)', 1)[1]) AS supplier_name,
    regexp_extract_all(body, '(?i)account[ \t]*(?:no\.?|number|#)[ \t]*[:-]?[ \t]*([a-z0-9-]+)', 1)[1] AS account_number,
    try_cast(replace(regexp_extract_all(
        body, '(?i)sub[ \t]*total[ \t]*[:-]?[ \t]*\$?([\d,]+(\.\d+)?)', 1)[1], ',', '') AS DOUBLE) AS subtotal,
    try_cast(replace(regexp_extract_all(
        body, '(?i)gst[ \t]*[:-]?[ \t]*\$?([\d,]+(\.\d+)?)', 1)[1], ',', '') AS DOUBLE) AS gst_amount,
    try_cast(replace(regexp_extract_all(
        body, '(?i)total[ \t]*(?:amount|due|payable)[ \t]*[:-]?[ \t]*\$?([\d,]+(\.\d+)?)', 1)[1], ',', '') AS DOUBLE
    ) AS total_amount
FROM texts
