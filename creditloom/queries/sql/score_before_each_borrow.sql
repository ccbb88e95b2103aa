SELECT borrows.*, coalesce(total_transactions, 0) AS prior_transactions, base_score, rule_score
FROM {borrows} AS borrows
LEFT JOIN {scored_wallets over histories_before_borrows} AS scores ON scores.wallet = borrows.txn_id
