SELECT
    wallet,
    count(*) - count(protocol) AS home_transactions,
    count(protocol) AS other_transactions,
    count(DISTINCT protocol) AS other_protocols,
    base_score,
    rule_score
FROM {pooled_transactions}
JOIN {rule_scores over pooled_transactions} USING (wallet)
GROUP BY wallet, base_score, rule_score
