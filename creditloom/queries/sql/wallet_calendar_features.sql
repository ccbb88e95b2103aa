SELECT wallet, unique_hours, unique_days_of_week, weekend_ratio FROM {wallet_features}
