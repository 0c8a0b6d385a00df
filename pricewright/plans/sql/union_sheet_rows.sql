-- uses: named_headers, check_sheet_headers
WITH picked AS (
    SELECT sheet_id, row_no, [nullif(cells[list_position(names, r)], '') FOR r IN required] AS texts,
        [regexp_replace(t, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') FOR t IN texts] AS bare
    FROM sheet_rows JOIN named_headers USING (sheet_id) JOIN check_sheet_headers USING (sheet_id)
    WHERE book_valid
)
SELECT sheet_id, row_no, texts[1] AS invoice_no, texts[2] AS stock_code, texts[3] AS description,
    CASE WHEN regexp_full_match(bare[4], '[+-]?(\d+(\.0*)?|\.0+)')
        THEN try_cast(try_cast(bare[4] AS DECIMAL(38, 0)) AS BIGINT) END AS quantity,
    CASE WHEN regexp_full_match(bare[5], '\d{4}-\d\d-\d\d([ T]\d\d:\d\d(:\d\d)?)?') AND bare[5] >= '0001'
        THEN try_strptime(replace(bare[5], 'T', ' '), ['%Y-%m-%d', '%Y-%m-%d %H:%M', '%Y-%m-%d %H:%M:%S'])
        END AS invoice_date,
    CASE WHEN regexp_full_match(bare[6], '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(bare[6] AS DOUBLE) END AS unit_price,
    texts[7] AS customer_id, texts[8] AS country,
    CASE
        WHEN texts[4] IS NOT NULL AND quantity IS NULL THEN 'quantity'
        WHEN texts[5] IS NOT NULL AND invoice_date IS NULL THEN 'invoice_date'
        WHEN texts[6] IS NOT NULL AND unit_price IS NULL THEN 'unit_price'
    END AS bad_field
FROM picked
WHERE list_count(texts) > 0
