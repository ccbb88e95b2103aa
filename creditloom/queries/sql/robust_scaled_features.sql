PIVOT (
    SELECT wallet, feature, (value - q2) / divisor AS scaled
    FROM {feature_values}
    JOIN {robust_scaler_parameters} USING (feature)
)
ON feature IN (
    'avg_daily_transactions',
    'volume_coefficient_variation',
    'consecutive_same_actions',
    'very_short_intervals',
    'liquidation_frequency',
    'reserve_concentration'
)
USING any_value(scaled)
