WITH correlations AS (
    SELECT corr(COLUMNS(* EXCLUDE (wallet, base_score, rule_score)), rule_score) FROM {scored_wallets}
)
SELECT feature, if(isnan(correlation), NULL, correlation) AS correlation
FROM correlations UNPIVOT INCLUDE NULLS (correlation FOR feature IN (COLUMNS(*)))
