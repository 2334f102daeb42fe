WITH ve AS (
    SELECT DISTINCT visit_id, tstamp, campaign, trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS action,
        CASE WHEN campaign IS NOT NULL THEN trim(query, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) END AS query
    FROM weblog
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY tstamp, campaign NULLS LAST, action, query NULLS LAST) AS pos
    FROM ve
), per_visit AS (
    SELECT visit_id,
        min(CASE WHEN action = 'landed' THEN pos END) AS land_pos,
        min(CASE WHEN action = 'order' THEN pos END) AS order_pos,
        min(CASE WHEN action = 'landed' THEN tstamp END) AS first_landed,
        min(CASE WHEN action = 'order' THEN tstamp END) AS first_order,
        arg_min(campaign, pos) FILTER (WHERE campaign IS NOT NULL) AS campaign
    FROM ordered GROUP BY visit_id
), converted AS (
    SELECT visit_id, campaign, first_landed, first_order FROM per_visit
    WHERE land_pos IS NOT NULL AND order_pos IS NOT NULL AND land_pos < order_pos
), conversions AS (
    SELECT c.campaign, q.query, count(*)::BIGINT AS conversions
    FROM converted c JOIN (SELECT DISTINCT visit_id, query FROM ve WHERE query IS NOT NULL) q USING (visit_id)
    WHERE c.campaign IS NOT NULL
    GROUP BY c.campaign, q.query
)
SELECT campaign, query, conversions,
    coalesce(stddev_pop(conversions) OVER (PARTITION BY query), 0)::DOUBLE AS std_dev
FROM conversions
