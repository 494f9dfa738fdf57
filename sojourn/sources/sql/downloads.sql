-- with: response_documents
SELECT response_id, fetched_at, row_number() OVER (PARTITION BY response_id ORDER BY document_no, place) AS issue_no,
    issue.key AS issue_key, issue.fields AS fields, issue.changelog AS changelog,
    coalesce(len(issue.changelog.histories), 0) AS n_histories
FROM (
    SELECT response_id, fetched_at, document_no, unnest(d.issues) AS issue, generate_subscripts(d.issues, 1) AS place
    FROM response_documents AS d
)
