WITH arrivals AS (
    SELECT make_timestamp(epoch_us(stored_at))::DATE AS arrival_date, valid.*
    FROM wallet_txns
    LEFT JOIN {distinct_transactions} AS valid ON valid.txn_id = wallet_txns.txn_id
)
SELECT
    arrival_date,
    count(*) AS rows_in,
    count(*) - count(txn_id) AS rows_removed,
    count(txn_id) AS rows_out,
    count(DISTINCT wallet) AS wallets,
    count(txn_id) - count(DISTINCT txn_id) AS repeated_rows,
    count(*) FILTER (ts::DATE < arrival_date) AS late_rows
FROM arrivals
GROUP BY arrival_date
