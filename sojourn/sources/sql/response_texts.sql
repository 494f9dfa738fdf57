-- Saved documents close in the first column. "readable" holds up to the first broken one.
SELECT *, bool_and(json_valid(text)) OVER (PARTITION BY response_id ORDER BY document_no) AS readable
FROM (
    SELECT response_id, fetched_at, unnest(texts) AS text, generate_subscripts(texts, 1) AS document_no
    FROM (SELECT *, string_split(replace(body, chr(10) || '}', chr(10) || '}' || chr(1)), chr(1)) AS texts FROM search_responses)
)
WHERE regexp_matches(text, '\S')
