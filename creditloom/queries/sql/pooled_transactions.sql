SELECT [0, txn_id] AS txn_id, NULL AS protocol, wallet, action, reserve, amount, ts FROM {clean_transactions}
UNION ALL
SELECT [1, event_id], protocol, wallet, action, reserve, amount, ts FROM {load_protocol_events}
