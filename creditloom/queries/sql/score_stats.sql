SELECT
    count(*) AS wallets,
    avg(rule_score) AS mean_score,
    median(rule_score) AS median_score,
    stddev_samp(rule_score) AS std_score,
    min(rule_score) AS min_score,
    max(rule_score) AS max_score
FROM {rule_scores}
