WITH repeats AS (
    SELECT wallet, count(*) - count(DISTINCT txn_id) AS repeats_removed FROM {clean_transactions} GROUP BY wallet
)
SELECT
    wallet,
    usual.rule_score,
    repeats_removed,
    once.base_score AS dedup_base_score,
    once.rule_score AS dedup_rule_score,
    once.rule_score - usual.rule_score AS score_change
FROM {rule_scores} AS usual
JOIN {rule_scores over distinct_transactions} AS once USING (wallet)
JOIN repeats USING (wallet)
