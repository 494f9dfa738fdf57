-- with: downloads
SELECT response_id, issue_no, issue_key, fields.created AS created_text, fields.summary AS summary, n_histories FROM downloads
