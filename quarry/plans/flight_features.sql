WITH flights AS (
    SELECT * FROM flight_history UNION ALL SELECT * FROM flight_schedule
), codes AS (
    SELECT dictionary, value, row_number() OVER (PARTITION BY dictionary ORDER BY value)::INTEGER AS code
    FROM (
        SELECT DISTINCT dictionary, value FROM (
            SELECT 'airline' AS dictionary, airline AS value FROM flights
            UNION ALL SELECT 'airport', origin FROM flights
            UNION ALL SELECT 'airport', dest FROM flights
            UNION ALL SELECT 'plane', plane_model FROM flights
            UNION ALL SELECT 'seat', seat_configuration FROM flights
        ) WHERE value IS NOT NULL
    )
), rows AS (
    SELECT DISTINCT f.flight_id, f.origin, f.scheduled, f.dep_delay, f.cancelled, f.sched_dep_time, f.month, f.dom, f.dow,
        f.airline, f.dest, f.plane_model, f.seat_configuration, f.distance
    FROM (SELECT *, false AS scheduled FROM flight_history UNION ALL SELECT *, true FROM flight_schedule) f
), feats AS (
    SELECT r.flight_id, r.origin, r.scheduled,
        CASE WHEN NOT r.scheduled THEN (CASE WHEN regexp_full_match(coalesce(r.dep_delay, ''), '[0-9]*[1-9][0-9]*') AND coalesce(r.cancelled IN ('0', 'NA'), false) THEN 1 ELSE 0 END) END::INTEGER AS label,
        [r.sched_dep_time / 100.0, r.month, r.dom, r.dow, a.code, d.code, p.code, s.code, r.distance]::DOUBLE[] AS features
    FROM rows r
    JOIN codes a ON a.dictionary = 'airline' AND a.value = r.airline
    JOIN codes d ON d.dictionary = 'airport' AND d.value = r.dest
    JOIN codes p ON p.dictionary = 'plane' AND p.value = r.plane_model
    JOIN codes s ON s.dictionary = 'seat' AND s.value = r.seat_configuration
)
SELECT flight_id, origin, scheduled, label, features FROM feats
