SELECT * FROM {clean_transactions} WHERE ts < TIMESTAMP '2024-04-01'
