SELECT
    wallet,
    txn_id AS deposit_txn_id,
    lead(txn_id) OVER timeline AS borrow_txn_id,
    lead(txn_id, 2) OVER timeline AS repay_txn_id,
    ts AS started_at,
    lead(ts, 2) OVER timeline AS finished_at
FROM {transaction_signals}
WINDOW timeline AS (PARTITION BY wallet ORDER BY seq_no)
QUALIFY starts_cycle
