"""DuckDB reference queries for the ``loading`` jobs."""

RAW_TRANSACTIONS = "SELECT * FROM transactions_raw"

_CSV_FIELD_PATTERN = '("([^"]|"")*"|[^",]*)'

CLASSIFIED_LINES = f"""
WITH layouts (target, width, date_at, limit_at) AS (
    VALUES ('companies_raw', 7, 5, NULL), ('cards_raw', 8, 5, 8),
           ('transactions_raw', 10, 4, NULL), ('support_tickets_raw', 9, 6, NULL)
),
split AS (
    SELECT *, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)
               FOR f IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] AS fields
    FROM export_lines JOIN layouts USING (target)
),
classified AS (
    SELECT *, CASE
        WHEN line_no = 1 OR line = '' THEN 'skipped'
        WHEN NOT regexp_full_match(line, '{_CSV_FIELD_PATTERN}(,{_CSV_FIELD_PATTERN})*') OR len(fields) <> width THEN 'bad_shape'
        WHEN fields[date_at] <> coalesce(strftime(try_cast(fields[date_at] AS DATE), '%Y-%m-%d'), '')
            OR fields[limit_at] <> '' AND try_cast(fields[limit_at] AS DECIMAL(10, 0)) IS NULL THEN 'bad_type'
        ELSE 'loaded' END AS outcome
    FROM split
)"""

FILE_LINE_COUNTS = f"""{CLASSIFIED_LINES}
SELECT target, file_name, count(*) AS total_lines,
       count(*) FILTER (outcome = 'skipped') AS skipped, count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
       count(*) FILTER (outcome = 'bad_type') AS bad_type, count(*) FILTER (outcome = 'loaded') AS loaded,
       sum(if(outcome = 'loaded', len([f FOR f IN fields IF f = '']), 0))::BIGINT AS empty_fields
FROM classified GROUP BY ALL
"""
