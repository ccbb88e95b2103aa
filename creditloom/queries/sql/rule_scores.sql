SELECT
    wallet,
    longevity + consistency + deposit_cover + repayment + diversification + low_concentration + action_balance
        + healthy_cycles AS reward_points,
    repeated_actions + rapid_fire + liquidations + liquidation_rate + heavy_borrowing + low_repayment + inactivity
        AS penalty_points,
    least(greatest(500 + reward_points - penalty_points, 0), 1000) AS base_score,
    round_even(round(base_score, 6), 0)::INT AS rule_score
FROM {rule_score_rewards}
JOIN {rule_score_penalties} USING (wallet)
