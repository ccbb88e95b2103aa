WITH statistics AS (
    SELECT
        mean_score AS mean,
        median_score AS median,
        std_score AS std,
        min_score::DOUBLE AS min,
        max_score::DOUBLE AS max
    FROM {score_stats}
),
low AS (SELECT wallets::DOUBLE AS count, * EXCLUDE wallets FROM {low_score_profile}),
high AS (SELECT wallets::DOUBLE AS count, * EXCLUDE wallets FROM {high_score_profile})
SELECT 'score_stats' AS section, * FROM statistics UNPIVOT INCLUDE NULLS (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'score_distribution', score_range, wallets FROM {score_distribution}
UNION ALL
SELECT 'low_score_behavior', * FROM low UNPIVOT (metric_value FOR metric IN (COLUMNS(*)))
UNION ALL
SELECT 'high_score_behavior', * FROM high UNPIVOT (metric_value FOR metric IN (COLUMNS(*)))
