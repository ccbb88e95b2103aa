SELECT score_range, feature, count(*) AS wallets, avg(value) AS mean_value, median(value) AS median_value
FROM {feature_values}
JOIN {rule_scores} USING (wallet)
JOIN {score_ranges} ON range_no = least(rule_score // 100, 9)
GROUP BY score_range, feature
