WITH neighbours AS (
    SELECT
        *,
        row_number() OVER timeline AS seq_no,
        (epoch_us(ts) - epoch_us(lag(ts) OVER timeline)) / 1e6 AS gap,
        coalesce(action = lag(action) OVER timeline, false) AS repeats_action,
        coalesce(
            action = 'deposit' AND lead(action) OVER timeline = 'borrow' AND lead(action, 2) OVER timeline = 'repay',
            false
        ) AS starts_cycle,
        list(amount) OVER (timeline ROWS 4 PRECEDING) AS run
    FROM {transactions}
    WINDOW timeline AS (PARTITION BY wallet ORDER BY ts, txn_id)
)
SELECT *, list_stddev_samp(if(seq_no >= 5 AND isfinite(list_max(run)), run, NULL)) AS rolling_std
FROM neighbours
