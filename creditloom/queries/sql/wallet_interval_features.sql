SELECT wallet, avg_interval_hours, median_interval_hours, interval_std, very_short_intervals FROM {wallet_features}
