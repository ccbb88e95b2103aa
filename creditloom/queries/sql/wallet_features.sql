WITH signals AS {transaction_signals},
days AS (
    SELECT wallet, stddev_samp(n) / avg(n) AS daily_variation
    FROM (SELECT wallet, count(*) AS n FROM signals GROUP BY wallet, ts::DATE)
    GROUP BY wallet
),
reserves AS (
    SELECT wallet, max(n) AS top_reserve
    FROM (SELECT wallet, count(reserve) AS n FROM signals GROUP BY wallet, reserve)
    GROUP BY wallet
),
flows AS (
    SELECT
        wallet,
        sum(if(action = 'deposit', amount, 0)) AS deposited,
        sum(if(action = 'borrow', amount, 0)) AS borrowed,
        sum(if(action = 'repay', amount, 0)) AS repaid
    FROM signals
    GROUP BY wallet
),
features AS (
    SELECT
        wallet,
        count(*) AS total_transactions,
        count(DISTINCT action) AS unique_actions,
        (epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000 + 1 AS days_active,
        total_transactions / days_active AS avg_daily_transactions,
        sum(amount) AS total_volume,
        total_volume / total_transactions AS avg_transaction_size,
        (quantile_disc(amount, 0.5) - quantile_disc(-amount, 0.5)) / 2 AS median_transaction_size,
        if(isfinite(total_volume), stddev_samp(amount) FILTER (isfinite(amount)), NULL) AS volume_std,
        volume_std / greatest(avg_transaction_size, 1e-10) AS volume_coefficient_variation,
        avg((action = 'deposit')::INT) AS deposit_ratio,
        avg((action = 'borrow')::INT) AS borrow_ratio,
        avg((action = 'repay')::INT) AS repay_ratio,
        avg((action = 'redeemunderlying')::INT) AS redeem_ratio,
        avg((action = 'liquidationcall')::INT) AS liquidation_ratio,
        any_value(deposited / greatest(borrowed, 1e-10)) AS deposit_to_borrow_ratio,
        any_value(repaid / greatest(borrowed, 1e-10)) AS repay_to_borrow_ratio,
        any_value(deposited - borrowed + repaid) AS net_position,
        count(DISTINCT reserve) AS unique_reserves,
        any_value(top_reserve) / total_transactions AS reserve_concentration,
        count(DISTINCT hour(ts)) AS unique_hours,
        count(DISTINCT isodow(ts)) AS unique_days_of_week,
        avg((isodow(ts) >= 6)::INT) AS weekend_ratio,
        avg(gap) / 3600 AS avg_interval_hours,
        median(gap) / 3600 AS median_interval_hours,
        stddev_samp(gap) / 3600 AS interval_std,
        avg((gap < 300)::INT) AS very_short_intervals,
        avg(repeats_action::INT) FILTER (seq_no > 1) AS consecutive_same_actions,
        count(*) FILTER (starts_cycle) / greatest(total_transactions - 2, 1) AS healthy_patterns,
        count(*) FILTER (action = 'liquidationcall') AS liquidation_count,
        liquidation_count / days_active AS liquidation_frequency,
        if(days_active > 7, 1 - any_value(daily_variation), 0) AS activity_consistency,
        if(total_transactions > 5, 1 / (1 + avg(rolling_std)), 0.5) AS volume_consistency
    FROM signals
    JOIN days USING (wallet)
    JOIN reserves USING (wallet)
    JOIN flows USING (wallet)
    GROUP BY wallet
)
SELECT wallet, CASE WHEN isfinite(COLUMNS(* EXCLUDE wallet)) THEN COLUMNS(* EXCLUDE wallet) ELSE 0 END
FROM features
