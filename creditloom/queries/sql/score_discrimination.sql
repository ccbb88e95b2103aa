WITH outcomes AS (
    SELECT
        rule_score,
        wallet IN (
            SELECT wallet FROM {clean_transactions} WHERE ts >= TIMESTAMP '2024-04-01' AND action = 'liquidationcall'
        ) AS is_bad
    FROM {rule_scores over transactions_before_cut_off}
),
ranked AS (
    SELECT
        is_bad,
        (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank,
        sum(is_bad::INT) OVER by_score / nullif(sum(is_bad::INT) OVER (), 0) AS bad_so_far,
        sum(1 - is_bad::INT) OVER by_score / nullif(sum(1 - is_bad::INT) OVER (), 0) AS good_so_far
    FROM outcomes
    WINDOW by_score AS (ORDER BY rule_score)
)
SELECT
    count(*) AS wallets,
    count(*) FILTER (is_bad) AS liquidated_later,
    (avg(mid_rank) FILTER (NOT is_bad) - (wallets - liquidated_later + 1) / 2) / nullif(liquidated_later, 0) AS auc,
    2 * auc - 1 AS gini,
    max(abs(bad_so_far - good_so_far)) AS ks_distance
FROM ranked
