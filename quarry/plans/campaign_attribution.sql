WITH orders AS (
    SELECT DISTINCT uid, visit_id, tstamp FROM weblog
    WHERE trim(action, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) = 'order'),
touches AS (
    SELECT DISTINCT uid, tstamp, campaign FROM weblog WHERE campaign IS NOT NULL),
credited AS (
    SELECT campaign,
           row_number() OVER (PARTITION BY o.uid, visit_id, o.tstamp ORDER BY t.tstamp, campaign) AS place,
           greatest(1, count(campaign) OVER (PARTITION BY o.uid, visit_id, o.tstamp)) AS touches
    FROM orders o LEFT JOIN touches t ON t.uid = o.uid AND t.tstamp <= o.tstamp)
SELECT campaign, count(*) FILTER (place = 1) AS first_touch, count(*) FILTER (place = touches) AS last_touch,
       sum(1.0 / touches) AS shared
FROM credited GROUP BY campaign
