SELECT
    count(DISTINCT wallet) AS total_wallets,
    count(*) AS total_transactions,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    total_transactions / nullif(total_wallets, 0) AS avg_transactions_per_wallet
FROM {clean_transactions}
