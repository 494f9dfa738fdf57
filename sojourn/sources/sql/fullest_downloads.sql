-- with: downloads
SELECT * FROM downloads WHERE issue_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY issue_key ORDER BY n_histories DESC, response_id DESC, issue_no DESC) = 1
