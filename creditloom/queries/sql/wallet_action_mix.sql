SELECT wallet, deposit_ratio, borrow_ratio, repay_ratio, redeem_ratio, liquidation_ratio FROM {wallet_features}
