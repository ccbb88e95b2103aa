SELECT wallet, total_volume, avg_transaction_size, median_transaction_size, volume_std, volume_coefficient_variation
FROM {wallet_features}
