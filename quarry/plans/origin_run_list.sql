SELECT row_number() OVER (ORDER BY airport)::INTEGER AS position, airport
FROM (SELECT DISTINCT airport FROM (
    SELECT origin AS airport FROM flight_history UNION ALL SELECT dest FROM flight_history
    UNION ALL SELECT origin FROM flight_schedule UNION ALL SELECT dest FROM flight_schedule) WHERE airport IS NOT NULL)
QUALIFY position <= 100000
