SELECT wallet, consecutive_same_actions, healthy_patterns FROM {wallet_features}
