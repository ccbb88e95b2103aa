SELECT
    wallet,
    consecutive_same_actions * 100 AS repeated_actions,
    very_short_intervals * 100 AS rapid_fire,
    liquidation_count::DOUBLE * 50 AS liquidations,
    liquidation_frequency * 100 AS liquidation_rate,
    greatest((borrow_ratio - 0.5) * 200, 0) AS heavy_borrowing,
    greatest((0.3 - repay_ratio) * 100, 0) AS low_repayment,
    least(greatest((7 - days_active) * 10, 0), 50)::DOUBLE AS inactivity
FROM {wallet_features}
