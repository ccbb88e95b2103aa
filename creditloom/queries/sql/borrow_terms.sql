WITH on_file AS (
    SELECT borrows.*, run_id, score AS filed_score
    FROM {borrows} AS borrows
    LEFT JOIN {filings} AS filings ON filings.wallet = borrows.wallet AND run_at <= ts
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY run_at DESC, run_id DESC) = 1
)
SELECT on_file.*, rate_spread_bps, collateral_pct, may_borrow
FROM on_file
LEFT JOIN loan_terms ON min_score <= filed_score
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY min_score DESC) = 1
