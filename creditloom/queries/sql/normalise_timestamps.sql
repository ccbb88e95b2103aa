WITH texts AS (
    SELECT DISTINCT
        event_id,
        trim(block_time, ' ') AS text,
        regexp_extract(text, '^(-?)(\d+)(?:\.(\d+))?$', ['sign', 'seconds', 'fraction']) AS number,
        regexp_extract(
            text,
            '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d):([0-5]\d)(?:\.(\d+))?(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
            ['date', 'hours', 'minutes', 'seconds', 'fraction', 'sign', 'zone_hours', 'zone_minutes']
        ) AS iso
    FROM protocol_events
),
instants AS (
    SELECT
        *,
        if(number.sign = '-', -1, 1) * try_cast(number.seconds || rpad(number.fraction, 6, '0') AS BIGINT)
            AS epoch_micros,
        if(iso.sign = '-', -1, 1) * (('0' || iso.zone_hours)::BIGINT * 60 + ('0' || iso.zone_minutes)::BIGINT) AS shift,
        ('0' || iso.hours)::BIGINT * 60 + ('0' || iso.minutes)::BIGINT - shift AS minutes,
        epoch_us(try_cast(iso.date AS DATE)) + minutes * 60000000 + (iso.seconds || rpad(iso.fraction, 6, '0'))::BIGINT
            AS iso_micros,
        if(number.seconds <> '', epoch_micros, if(abs(shift) <= 18 * 60, iso_micros, NULL)) AS micros
    FROM texts
)
SELECT
    event_id,
    CASE
        WHEN coalesce(text, '') = '' THEN 'missing'
        WHEN micros IS NULL OR abs(micros) > 9223372036000000 THEN 'invalid'
        WHEN number.seconds <> '' THEN 'epoch'
        ELSE 'iso'
    END AS time_form,
    make_timestamp(if(time_form IN ('epoch', 'iso'), micros, NULL)) AS ts
FROM instants
