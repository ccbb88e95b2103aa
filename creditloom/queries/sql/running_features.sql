SELECT
    wallet,
    first_ts,
    last_ts,
    total_transactions,
    days_active,
    avg_daily_transactions,
    total_volume,
    avg_transaction_size,
    deposit_ratio,
    borrow_ratio,
    repay_ratio,
    deposit_to_borrow_ratio,
    repay_to_borrow_ratio,
    liquidation_count,
    liquidation_frequency
FROM {wallet_features}
JOIN (SELECT wallet, min(ts) AS first_ts, max(ts) AS last_ts FROM {transactions} GROUP BY wallet) USING (wallet)
