WITH batches AS (
    SELECT DISTINCT user_wallet AS wallet, date_trunc('month', make_timestamp(epoch_us(stored_at)))::DATE AS batch
    FROM wallet_txns
    WHERE txn_id IN (SELECT txn_id FROM {clean_transactions})
)
SELECT
    wallet,
    refreshes,
    last_batch,
    total_transactions,
    days_active,
    median_interval_hours,
    consecutive_same_actions,
    volume_consistency,
    base_score
FROM {scored_wallets}
JOIN (SELECT wallet, count(*) AS refreshes, max(batch) AS last_batch FROM batches GROUP BY wallet) USING (wallet)
