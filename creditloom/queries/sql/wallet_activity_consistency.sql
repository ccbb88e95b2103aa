SELECT wallet, active_dates, days_active, activity_consistency
FROM {wallet_features}
JOIN (SELECT wallet, count(DISTINCT ts::DATE) AS active_dates FROM {transactions} GROUP BY wallet) USING (wallet)
