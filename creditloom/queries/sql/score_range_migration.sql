SELECT
    earlier.score_range AS from_range,
    later.score_range AS to_range,
    count(*) AS moves,
    count(DISTINCT wallet) AS wallets,
    count(*) / sum(count(*)) OVER (PARTITION BY earlier.score_range) AS share
FROM {filings}
JOIN {score_ranges} AS earlier ON earlier.range_no = least(previous_score // 100, 9)
JOIN {score_ranges} AS later ON later.range_no = least(score // 100, 9)
WHERE previous_score IS NOT NULL
GROUP BY earlier.score_range, later.score_range
