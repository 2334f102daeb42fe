SELECT DISTINCT visit_id, tstamp, campaign, trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS action,
    CASE WHEN campaign IS NOT NULL THEN query END AS query
FROM weblog
