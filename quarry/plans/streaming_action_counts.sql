SELECT date_trunc('hour', tstamp)::TIMESTAMP AS hour,
       trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS action,
       count(*)::BIGINT AS events
FROM (SELECT DISTINCT * FROM weblog)
GROUP BY ALL
