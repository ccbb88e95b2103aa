SELECT days_active, rule_score, count(*) AS wallets FROM {scored_wallets} GROUP BY days_active, rule_score
