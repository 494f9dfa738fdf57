-- Every delivered record with its fields, its time and the reason why it is bad, if it is.
WITH lines AS (
    SELECT 'transitions' AS feed, 6 AS width, * FROM transition_lines
    UNION ALL SELECT 'creations', 2, * FROM creation_lines
), cut AS (
    SELECT *, list_transform(regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
        lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), nullif(cell, ''))) AS cells
    FROM lines
), judged AS (
    SELECT *,
        try_cast(regexp_extract(cells[2], '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?)([+-]\d{4})?$', 1)
            AS TIMESTAMP) AS moment,
        CASE WHEN line_text IS NULL THEN 'missing'
             WHEN NOT regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",]*),)+') THEN 'quote'
             WHEN len(cells) <> width THEN 'width'
             WHEN cells[2] IS NOT NULL AND moment IS NULL THEN 'time' END AS reason
    FROM cut
)
SELECT *, count(*) OVER same_file AS records_blocked, count(reason) OVER same_file = 0 AS loads
FROM judged WINDOW same_file AS (PARTITION BY feed, file_id)
