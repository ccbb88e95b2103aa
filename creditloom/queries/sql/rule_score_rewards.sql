SELECT
    wallet,
    least(days_active / 30 * 50, 100) AS longevity,
    activity_consistency * 80 AS consistency,
    least(deposit_to_borrow_ratio * 20, 60) AS deposit_cover,
    least(repay_to_borrow_ratio * 40, 40) AS repayment,
    least(unique_reserves * 10, 40)::DOUBLE AS diversification,
    (1 - reserve_concentration) * 20 AS low_concentration,
    (1 - abs(deposit_ratio - borrow_ratio)) * 40 AS action_balance,
    healthy_patterns * 40 AS healthy_cycles
FROM {wallet_features}
