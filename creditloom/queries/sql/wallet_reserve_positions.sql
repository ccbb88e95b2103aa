WITH positions AS (
    SELECT
        wallet,
        reserve,
        count(*) AS transactions,
        count(*) / sum(count(*)) OVER (PARTITION BY wallet) AS wallet_share,
        decimals_used,
        sum(if(action = 'deposit', amount, 0)) AS deposited,
        sum(if(action = 'borrow', amount, 0)) AS borrowed,
        sum(if(action = 'repay', amount, 0)) AS repaid,
        sum(if(action = 'redeemunderlying', amount, 0)) AS redeemed
    FROM {token_transactions}
    GROUP BY wallet, reserve, decimals_used
)
SELECT * REPLACE (
    if(isinf(deposited), 0, deposited) AS deposited,
    if(isinf(borrowed), 0, borrowed) AS borrowed,
    if(isinf(repaid), 0, repaid) AS repaid,
    if(isinf(redeemed), 0, redeemed) AS redeemed
)
FROM positions
WHERE reserve IS NOT NULL
