UNPIVOT (SELECT wallet, COLUMNS(* EXCLUDE wallet)::DOUBLE FROM {wallet_features})
ON COLUMNS(* EXCLUDE wallet) INTO NAME feature VALUE value
