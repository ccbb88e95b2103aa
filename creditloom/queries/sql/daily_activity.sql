SELECT
    wallet,
    ts::DATE AS activity_date,
    count(*) AS transactions,
    count(*) FILTER (action = 'deposit') AS deposits,
    count(*) FILTER (action = 'borrow') AS borrows,
    count(*) FILTER (action = 'repay') AS repays,
    count(*) FILTER (action = 'redeemunderlying') AS redeems,
    count(*) FILTER (action = 'liquidationcall') AS liquidations,
    if(isinf(sum(amount)), 0, sum(amount)) AS volume
FROM {clean_transactions}
GROUP BY wallet, activity_date
