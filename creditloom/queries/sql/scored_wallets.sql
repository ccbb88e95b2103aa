SELECT * FROM {wallet_features} JOIN (SELECT wallet, base_score, rule_score FROM {rule_scores}) USING (wallet)
