WITH numbered AS (
    SELECT *, count(*) FILTER (gap >= 300) OVER (PARTITION BY wallet ORDER BY seq_no) AS session
    FROM {transaction_signals}
)
SELECT
    wallet,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS transactions,
    count(DISTINCT action) AS unique_actions
FROM numbered
GROUP BY wallet, session
HAVING count(*) >= 2
