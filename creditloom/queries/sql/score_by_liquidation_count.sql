SELECT liquidation_count, rule_score, count(*) AS wallets FROM {scored_wallets} GROUP BY liquidation_count, rule_score
