SELECT wallet, rule_score AS final_score, rank() OVER (ORDER BY rule_score DESC) AS score_rank FROM {rule_scores}
