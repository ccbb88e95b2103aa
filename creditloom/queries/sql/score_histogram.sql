WITH scores AS (
    SELECT
        rule_score,
        if(min(rule_score) OVER () = max(rule_score) OVER (), 0.5, 0) AS padding,
        min(rule_score) OVER () - padding AS low,
        max(rule_score) OVER () + padding AS high,
        unnest(range(20))::INT AS bin_no
    FROM {rule_scores}
)
SELECT
    bin_no,
    low + bin_no * (high - low) / 20 AS bin_start,
    low + (bin_no + 1) * (high - low) / 20 AS bin_end,
    count(*) FILTER (
        20 * (rule_score - low) >= bin_no * (high - low)
        AND (bin_no = 19 OR 20 * (rule_score - low) < (bin_no + 1) * (high - low))
    ) AS wallets
FROM scores
GROUP BY bin_no, low, high
