SELECT
    txn_id,
    user_wallet,
    action_name,
    epoch_seconds,
    make_timestamp(epoch_us(stored_at)) AS stored_at,
    CASE
        WHEN user_wallet IS NULL THEN 'no_wallet'
        WHEN action_name IS NULL THEN 'no_action'
        WHEN epoch_seconds IS NULL THEN 'no_time'
        WHEN epoch_seconds NOT BETWEEN -9223372036 AND 9223372036 THEN 'bad_time'
    END AS reason
FROM wallet_txns
WHERE reason IS NOT NULL
