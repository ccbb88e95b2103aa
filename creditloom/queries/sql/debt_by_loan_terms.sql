WITH terms AS (
    SELECT wallet, rate_spread_bps, collateral_pct, may_borrow
    FROM {rule_scores}
    LEFT JOIN loan_terms ON min_score <= rule_score
    QUALIFY row_number() OVER (PARTITION BY wallet ORDER BY min_score DESC) = 1
)
SELECT
    reserve,
    rate_spread_bps,
    collateral_pct,
    may_borrow,
    count(*) AS borrowers,
    sum(borrowed - repaid) AS open_debt,
    max(borrowed - repaid) AS largest_debt
FROM {wallet_reserve_positions}
JOIN terms USING (wallet)
WHERE borrowed - repaid > borrowed * 1e-6
GROUP BY ALL
