WITH ve AS (
    SELECT DISTINCT visit_id, tstamp, campaign, trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS action
    FROM weblog
), ordered AS (
    SELECT *, row_number() OVER (PARTITION BY visit_id ORDER BY tstamp, campaign NULLS LAST, action) AS pos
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
    SELECT campaign, (epoch_us(first_order) - epoch_us(first_landed)) // 1000000 AS seconds FROM per_visit
    WHERE land_pos IS NOT NULL AND order_pos IS NOT NULL AND land_pos < order_pos AND campaign IS NOT NULL
)
SELECT campaign, count(*)::BIGINT AS converted_visits, avg(seconds)::DOUBLE AS mean_seconds,
       quantile_disc(seconds, 0.5)::BIGINT AS median_seconds, max(seconds)::BIGINT AS max_seconds
FROM converted GROUP BY campaign
