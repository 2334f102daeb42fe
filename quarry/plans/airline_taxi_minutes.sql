SELECT origin, airline, sum(try_cast(taxi_time_out AS BIGINT))::BIGINT AS total
FROM (SELECT DISTINCT flight_id, origin, airline, taxi_time_out FROM flight_history)
WHERE regexp_full_match(taxi_time_out, '[0-9]+') GROUP BY ALL HAVING sum(try_cast(taxi_time_out AS BIGINT)) >= 2
