SELECT
    count(*) AS wallets,
    avg(liquidation_count) AS avg_liquidations,
    avg(consecutive_same_actions) AS avg_consecutive_actions,
    avg(very_short_intervals) AS avg_very_short_intervals,
    avg(days_active) AS avg_days_active
FROM {scored_wallets}
WHERE rule_score < 300
HAVING count(*) > 0
