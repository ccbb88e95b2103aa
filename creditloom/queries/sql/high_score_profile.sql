SELECT
    count(*) AS wallets,
    avg(days_active) AS avg_days_active,
    avg(deposit_to_borrow_ratio) AS avg_deposit_to_borrow_ratio,
    avg(repay_to_borrow_ratio) AS avg_repay_to_borrow_ratio,
    avg(unique_reserves) AS avg_unique_reserves,
    avg(healthy_patterns) AS avg_healthy_patterns
FROM {scored_wallets}
WHERE rule_score >= 700
HAVING count(*) > 0
