WITH origins AS (
    SELECT DISTINCT origin FROM flight_history WHERE origin IN (SELECT origin FROM flight_schedule)
)
SELECT flight_id, origin,
    ('0x' || substr(md5('11241969:' || flight_id::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 < 0.82 AS is_train
FROM (SELECT DISTINCT flight_id, origin FROM flight_history) h
WHERE origin IN (SELECT origin FROM origins)
