SELECT
    wallet,
    run_id,
    make_timestamp(epoch_us(score_runs.run_at)) AS run_at,
    min(filed_score) AS score,
    lag(score) OVER (PARTITION BY wallet ORDER BY score_runs.run_at, run_id) AS previous_score
FROM run_scores
JOIN score_runs USING (run_id)
WHERE wallet IS NOT NULL AND filed_score BETWEEN 0 AND 1000
GROUP BY wallet, run_id, score_runs.run_at
