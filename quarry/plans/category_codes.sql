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
)
SELECT dictionary, value, code FROM codes
