-- with: response_texts, response_documents, downloads
SELECT response_id,
    (SELECT count(*) FROM response_documents AS d WHERE d.response_id = r.response_id) AS n_documents,
    (SELECT count(*) FROM response_documents AS d WHERE d.response_id = r.response_id AND d.issues IS NULL) AS n_errors,
    (SELECT count(*) FROM downloads AS d WHERE d.response_id = r.response_id) AS n_issues,
    (SELECT count(DISTINCT issue_key) FROM downloads AS d WHERE d.response_id = r.response_id) AS n_keys,
    (SELECT coalesce(sum(total - len(d.issues)), 0)::BIGINT FROM response_documents AS d
     WHERE d.response_id = r.response_id AND total > len(d.issues)) AS n_unsent,
    CASE WHEN NOT regexp_matches(coalesce(body, ''), '\S') THEN 'empty'
         WHEN response_id IN (SELECT response_id FROM response_texts WHERE NOT readable) THEN 'broken'
         WHEN response_id IN (SELECT response_id FROM response_documents AS d WHERE d.issues IS NULL) THEN 'error'
         WHEN response_id IN (SELECT response_id FROM response_documents AS d WHERE total > len(d.issues)) THEN 'incomplete'
         ELSE 'ok' END AS verdict
FROM search_responses AS r
