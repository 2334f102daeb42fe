SELECT uid, visit_id, tstamp, trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS action, campaign,
    CASE WHEN campaign IS NOT NULL THEN query END AS query, experiments
FROM weblog
