SELECT
    wallet,
    count(*) AS total_transactions,
    max(ts) AS last_ts,
    base_score,
    rule_score,
    CASE WHEN rule_score < 300 THEN 'low' WHEN rule_score >= 700 THEN 'high' ELSE 'middle' END AS segment
FROM {transactions}
JOIN {rule_scores} USING (wallet)
GROUP BY wallet, base_score, rule_score
