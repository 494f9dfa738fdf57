-- with: response_texts
SELECT response_id, fetched_at, document_no, unnest(from_json(if(readable, text, NULL), '{"total": "BIGINT", "issues": [{
    "key": "VARCHAR",
    "fields": {"created": "VARCHAR", "resolutiondate": "VARCHAR", "summary": "VARCHAR", "status": {"name": "VARCHAR"}},
    "changelog": {"histories": [{
        "created": "VARCHAR", "author": {"key": "VARCHAR", "displayName": "VARCHAR"},
        "items": [{"field": "VARCHAR", "fromString": "VARCHAR", "toString": "VARCHAR"}]}]}}]}'))
FROM response_texts WHERE readable
