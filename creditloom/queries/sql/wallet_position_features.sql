SELECT wallet, deposit_to_borrow_ratio, repay_to_borrow_ratio, net_position FROM {wallet_features}
