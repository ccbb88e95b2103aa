SELECT
    score_range,
    count(wallet) AS wallets,
    100 * count(wallet) / greatest(sum(count(wallet)) OVER (), 1) AS percentage,
    classification
FROM {score_ranges}
LEFT JOIN {rule_scores} ON range_no = least(rule_score // 100, 9)
GROUP BY score_range, classification
