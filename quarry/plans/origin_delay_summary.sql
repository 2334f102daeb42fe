SELECT origin, count(*)::BIGINT AS flights, sum(label)::BIGINT AS late,
    sum(label)::DOUBLE / count(*) AS late_share,
    count(*) FILTER (WHERE cancelled = '1')::BIGINT AS cancelled,
    count(delay)::BIGINT AS delayed_flights, avg(delay)::DOUBLE AS mean_delay
FROM (SELECT origin, cancelled, CASE WHEN regexp_full_match(coalesce(dep_delay, ''), '[0-9]*[1-9][0-9]*') AND coalesce(cancelled IN ('0', 'NA'), false) THEN 1 ELSE 0 END AS label, CASE WHEN coalesce(cancelled IN ('0', 'NA'), false) AND regexp_full_match(coalesce(dep_delay, ''), '-?[0-9]+') THEN TRY_CAST(dep_delay AS BIGINT) END AS delay
      FROM (SELECT DISTINCT flight_id, origin, dep_delay, cancelled FROM flight_history))
GROUP BY origin
