WITH later AS (
    SELECT wallet, bool_or(action = 'liquidationcall') AS was_liquidated
    FROM {clean_transactions}
    WHERE ts >= TIMESTAMP '2024-04-01'
    GROUP BY wallet
)
SELECT
    score_range,
    count(rule_score) AS wallets,
    count(was_liquidated) AS active_later,
    count(*) FILTER (was_liquidated) AS liquidated_later,
    liquidated_later / nullif(wallets, 0) AS liquidation_rate
FROM {score_ranges}
LEFT JOIN {rule_scores over transactions_before_cut_off} ON range_no = least(rule_score // 100, 9)
LEFT JOIN later USING (wallet)
GROUP BY score_range
