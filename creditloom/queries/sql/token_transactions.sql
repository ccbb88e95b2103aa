SELECT
    txn_id,
    wallet,
    action,
    reserve,
    ts,
    if(unit_decimals BETWEEN 0 AND 36, unit_decimals, 18) AS decimals_used,
    amount * pow(10, 18 - decimals_used) AS amount
FROM {clean_transactions}
LEFT JOIN reserve_assets ON asset_symbol = reserve
