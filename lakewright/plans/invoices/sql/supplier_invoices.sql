-- uses: document_claims
WITH claimed AS (
    SELECT file_path, supplier_id, coalesce(invoice_type, 'UNKNOWN') AS invoice_type,
        try_cast(coalesce(field_patterns_json, '{}') AS JSON) AS patterns,
        array_to_string([coalesce(page, '') FOR page IN page_texts], chr(10)) AS body
    FROM document_claims JOIN invoice_files USING (file_path) JOIN supplier_terms USING (supplier_id)
    WHERE page_texts IS NOT NULL
), extracted AS (
    SELECT *, [
        regexp_replace(try(regexp_extract_all(body, patterns ->> field, 1, 'i')[1]), '^\s+|\s+$', '', 'g')
        FOR field IN ['invoice_number', 'invoice_date', 'billing_period', 'total_amount', 'meter_id', 'purchase_order']
    ] AS found
    FROM claimed WHERE json_type(patterns) = 'OBJECT'
)
SELECT file_path, supplier_id, invoice_type, found[1] AS invoice_number,
    try_strptime(regexp_extract(found[2], '^\d\d/\d\d/\d{4}$'), '%m/%d/%Y')::DATE AS invoice_date,
    try_strptime(regexp_extract(found[3], '^\d\d/\d{4}$'), '%m/%Y')::DATE AS billing_period,
    try_cast(regexp_extract(translate(found[4], ',$', ''), '^[+-]?\d+(\.\d+)?$') AS DOUBLE) AS total_amount,
    found[5] AS meter_id, found[6] AS purchase_order
FROM extracted
