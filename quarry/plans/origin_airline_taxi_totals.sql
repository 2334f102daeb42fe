SELECT origin, airline, count(*)::BIGINT AS flights,
    sum(DISTINCT CASE WHEN regexp_full_match(coalesce(taxi_time_in, ''), '[0-9]+') THEN TRY_CAST(taxi_time_in AS BIGINT) END)::BIGINT AS taxi_in_total
FROM (SELECT DISTINCT flight_id, origin, airline, taxi_time_in FROM flight_history)
GROUP BY origin, airline
