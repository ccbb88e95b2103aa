SELECT event_id AS txn_id, wallet, action, reserve, amount, ts FROM {load_protocol_events}
