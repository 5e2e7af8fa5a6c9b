WITH matched AS (
    SELECT line_no, timestamp_raw, regexp_extract(
        timestamp_raw,
        '^(\d{4}-\d\d-\d\d)[T ](\d\d):(\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?'
            || '(Z|[+-]\d\d:\d\d|\+\d\d\d\d|\+\d\d|)$',
        ['date', 'hour', 'minute', 'second', 'fraction', 'zone']) AS part
    FROM raw_payments
), numbers AS (
    SELECT
        line_no,
        timestamp_raw,
        part.zone AS zone,
        if(part.date LIKE '0000%', NULL, try_cast(part.date AS DATE)) AS day,
        concat('0', part.hour)::BIGINT AS hour,
        concat('0', part.minute)::BIGINT AS minute,
        concat('0', part.second)::BIGINT AS second,
        rpad(coalesce(part.fraction, ''), 6, '0')::BIGINT AS micros,
        rpad(regexp_replace(part.zone, '\D', '', 'g'), 4, '0')::INTEGER AS hhmm
    FROM matched
), shifted AS (
    SELECT
        *,
        if(zone LIKE '-%', -1, 1) * (hhmm // 100 * 60 + hhmm % 100) AS shift,
        day + to_microseconds(((hour * 60 + minute - shift) * 60 + second) * 1000000 + micros) AS utc,
        (hour < 24 AND minute < 60 AND second < 60 AND hhmm % 100 < 60 AND hhmm <= 1800
            AND year(utc) BETWEEN 1 AND 9999) IS TRUE AS valid
    FROM numbers
)
SELECT
    line_no,
    if(valid, utc, NULL) AS timestamp_utc,
    CASE
        WHEN timestamp_raw IS NULL THEN 'missing'
        WHEN NOT valid THEN 'invalid'
        WHEN zone = 'Z' THEN 'zulu'
        WHEN zone = '' THEN 'naive'
        ELSE 'offset'
    END AS zone_form,
    if(valid, shift, NULL)::INTEGER AS offset_minutes
FROM shifted
