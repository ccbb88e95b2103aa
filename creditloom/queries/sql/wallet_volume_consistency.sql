SELECT wallet, volume_consistency FROM {wallet_features}
