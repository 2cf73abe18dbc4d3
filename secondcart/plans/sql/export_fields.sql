-- Each raw record's unquoted fields with null for missing ones, and those fields as timestamps.
WITH records AS (
    SELECT 'order' AS kind, * FROM order_csv
    UNION ALL
    SELECT 'review', * FROM review_csv
),
split AS (
    SELECT
        kind,
        line_no,
        if(
            regexp_full_match(raw_text || ',', '(("([^"]|"")*"|[^",\r\n]*),)+'),
            regexp_extract_all(raw_text || ',', '("([^"]|"")*"|[^",\r\n]*),', 1),
            NULL
        ) AS quoted,
        [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN quoted] AS unquoted,
        [
            '', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '-NaN', '-nan', '<NA>',
            '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN'
        ] AS missing_markers
    FROM records
)
SELECT
    kind,
    line_no,
    [if(list_contains(missing_markers, f), NULL, f) FOR f IN unquoted] AS fields,
    [
        if(
            regexp_full_match(f, '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                AND f NOT LIKE '0000%',
            try_cast(f AS TIMESTAMP),
            NULL
        )
        FOR f IN fields
    ] AS times
FROM split
