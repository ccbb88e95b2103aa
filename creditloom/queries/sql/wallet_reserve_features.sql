SELECT wallet, unique_reserves, reserve_concentration FROM {wallet_features}
