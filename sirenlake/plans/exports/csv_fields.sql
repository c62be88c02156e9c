-- Each file's RFC 4180 records, numbered from 1, as lists of unquoted fields.
-- A line starts a record if the lines before it hold an even number of quotes.
WITH counted AS (
    SELECT *, coalesce(sum(len(string_split(line_text, '"')) - 1) OVER earlier, 0) AS quotes_before
    FROM export_lines
    WINDOW earlier AS (
        PARTITION BY file_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), numbered AS (
    SELECT *,
        count(*) FILTER (quotes_before % 2 = 0) OVER (PARTITION BY file_id ORDER BY line_no) AS n
    FROM counted
), joined AS (
    SELECT file_id, n, string_agg(line_text, chr(10) ORDER BY line_no) AS record
    FROM numbered
    GROUP BY file_id, n
)
SELECT
    file_id,
    row_number() OVER (PARTITION BY file_id ORDER BY n) AS record_no,
    list_transform(
        regexp_extract_all(record || ',', '("(?:[^"]|"")*"|[^,"]*),', 1),
        lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)
    ) AS fields
FROM joined
WHERE record <> ''
