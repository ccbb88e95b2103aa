-- Each wallet's history up to the end of each of its active months, as if it were a wallet of its own.
SELECT struct_pack(name := months.wallet, month_start) AS wallet, txn_id, action, reserve, amount, ts
FROM (SELECT DISTINCT wallet, date_trunc('month', ts)::DATE AS month_start FROM {clean_transactions}) AS months
JOIN {clean_transactions} AS history ON history.wallet = months.wallet AND ts < month_start + INTERVAL 1 MONTH
