SELECT
    txn_id,
    user_wallet AS wallet,
    action_name AS action,
    action_data.asset_symbol AS reserve,
    coalesce(try_cast(regexp_replace(action_data.amount, '[^0-9.]', '', 'g') AS DOUBLE), 0) / 1e18 AS amount,
    make_timestamp(epoch_seconds * 1000000) AS ts
FROM wallet_txns
WHERE user_wallet IS NOT NULL AND action_name IS NOT NULL AND epoch_seconds BETWEEN -9223372036 AND 9223372036
