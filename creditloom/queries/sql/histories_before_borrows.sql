-- The history that precedes each borrow, as if it were a wallet named after the borrow's id.
SELECT borrows.txn_id AS wallet, history.txn_id, action, reserve, amount, history.ts
FROM {borrows} AS borrows
JOIN {clean_transactions} AS history ON history.wallet = borrows.wallet AND history.ts < borrows.ts
