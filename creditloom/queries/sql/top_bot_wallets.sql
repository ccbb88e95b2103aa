WITH shares AS (
    SELECT wallet, (count(*) FILTER (repeats_action) + count(*) FILTER (gap < 300)) / greatest(count(*) - 1, 1) AS share
    FROM {transaction_signals}
    GROUP BY wallet
)
SELECT
    (row_number() OVER (ORDER BY share DESC, total_transactions DESC, wallet))::INT AS bot_rank,
    wallet,
    100 * share AS bot_penalty,
    total_transactions,
    rule_score
FROM {scored_wallets}
JOIN shares USING (wallet)
QUALIFY bot_rank <= 100
