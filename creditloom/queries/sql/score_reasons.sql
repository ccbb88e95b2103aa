WITH losses AS (
    SELECT
        penalties.*,
        100 - longevity AS longevity,
        80 - consistency AS consistency,
        60 - deposit_cover AS deposit_cover,
        40 - repayment AS repayment,
        40 - diversification AS diversification,
        20 - low_concentration AS low_concentration,
        40 - action_balance AS action_balance,
        40 - healthy_cycles AS healthy_cycles
    FROM {rule_score_penalties} AS penalties
    JOIN {rule_score_rewards} USING (wallet)
)
SELECT
    wallet,
    rule_score,
    (row_number() OVER (PARTITION BY wallet ORDER BY round(points_lost, 6) DESC, reason))::INT AS reason_rank,
    reason,
    points_lost
FROM (UNPIVOT losses ON COLUMNS(* EXCLUDE wallet) INTO NAME reason VALUE points_lost)
JOIN {rule_scores} USING (wallet)
WHERE points_lost > 0
QUALIFY reason_rank <= 3
