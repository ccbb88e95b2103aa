SELECT txn_id, wallet, ts FROM {distinct_transactions} WHERE action = 'borrow'
