-- uses: named_headers
WITH books AS (
    SELECT book_id, flatten(list(names)) AS book_names FROM named_headers GROUP BY book_id
)
SELECT sheet_id, book_id,
    coalesce(list_aggregate([r FOR r IN required IF NOT list_contains(names, r)], 'string_agg', ','), '')
        AS sheet_missing,
    coalesce(list_aggregate([r FOR r IN required IF NOT list_contains(book_names, r)], 'string_agg', ','), '')
        AS book_missing,
    book_missing = '' AS book_valid,
    len([h FOR h IN trimmed IF h IN ('Invoice', 'Customer ID', 'Price')])::INT AS renamed_headers,
    len([n FOR n IN names IF n <> '' AND NOT list_contains(required, n)])::INT AS extra_headers,
    len(list_filter(names, lambda n, i: list_contains(required, n) AND list_position(names, n) < i))::INT
        AS repeated_headers
FROM named_headers JOIN books USING (book_id)
