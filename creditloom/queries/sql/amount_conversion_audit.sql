WITH texts AS (
    SELECT DISTINCT txn_id, action_data.amount AS amount_text, regexp_replace(amount_text, '[^0-9.]', '', 'g') AS kept
    FROM wallet_txns
)
SELECT
    txn_id,
    amount_text,
    CASE
        WHEN coalesce(amount_text, '') = '' THEN 'missing'
        WHEN NOT regexp_matches(kept, '[0-9]') OR kept LIKE '%.%.%' THEN 'unreadable'
        WHEN isinf(try_cast(kept AS DOUBLE)) THEN 'overflow'
        WHEN kept <> amount_text THEN 'altered'
    END AS problem,
    coalesce(try_cast(kept AS DOUBLE), 0) / 1e18 AS amount
FROM texts
WHERE problem IS NOT NULL
