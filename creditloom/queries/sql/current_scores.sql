SELECT wallet, score AS current_score, run_id, run_at, previous_score
FROM {filings}
QUALIFY row_number() OVER (PARTITION BY wallet ORDER BY run_at DESC, run_id DESC) = 1
