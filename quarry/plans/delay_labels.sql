SELECT flight_id, origin, CASE WHEN regexp_full_match(coalesce(dep_delay, ''), '[0-9]*[1-9][0-9]*') AND coalesce(cancelled IN ('0', 'NA'), false) THEN 1 ELSE 0 END::INTEGER AS label
FROM (SELECT DISTINCT flight_id, origin, dep_delay, cancelled FROM flight_history)
