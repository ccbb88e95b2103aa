SELECT
    wallet,
    usual.rule_score,
    tokens.base_score AS token_base_score,
    tokens.rule_score AS token_rule_score,
    tokens.rule_score - usual.rule_score AS score_change
FROM {rule_scores} AS usual
JOIN {rule_scores over token_transactions} AS tokens USING (wallet)
