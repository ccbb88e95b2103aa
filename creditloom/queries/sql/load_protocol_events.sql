SELECT
    event_id,
    protocol,
    account AS wallet,
    eventname AS action,
    symbol AS reserve,
    coalesce(try_cast(regexp_replace(amount_wei, '[^0-9.]', '', 'g') AS DOUBLE), 0) / 1e18 AS amount,
    ts
FROM protocol_events
JOIN {normalise_timestamps} USING (event_id)
WHERE account IS NOT NULL AND eventname IS NOT NULL AND ts IS NOT NULL
