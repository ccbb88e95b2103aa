SELECT
    wallet,
    total_transactions,
    unique_actions,
    days_active,
    avg_daily_transactions,
    liquidation_count,
    liquidation_frequency
FROM {wallet_features}
