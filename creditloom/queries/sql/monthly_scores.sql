SELECT
    scores.wallet.name AS wallet,
    scores.wallet.month_start AS month_start,
    total_transactions AS transactions_to_date,
    base_score,
    rule_score,
    rule_score - lag(rule_score) OVER (PARTITION BY scores.wallet.name ORDER BY month_start) AS score_change
FROM {scored_wallets over histories_by_month} AS scores
