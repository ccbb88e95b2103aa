SELECT
    wallet,
    seq_no,
    txn_id,
    gap::BIGINT AS gap_seconds,
    coalesce(gap < 300, false) AS is_rapid,
    repeats_action,
    starts_cycle,
    rolling_std
FROM {transaction_signals}
