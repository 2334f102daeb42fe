WITH ev AS (
    SELECT DISTINCT uid, tstamp, trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS a FROM weblog
), ranked AS (
    SELECT uid, tstamp, a, row_number() OVER (PARTITION BY uid ORDER BY tstamp, a) AS rn FROM ev
), bots AS (
    SELECT f.uid FROM ranked f JOIN ranked s ON f.uid = s.uid AND f.rn = 1 AND s.rn = 2
    WHERE f.a = 'landed' AND s.a = 'adclick' AND epoch_us(s.tstamp) - epoch_us(f.tstamp) <= 11000000
), human AS (
    SELECT w.*, trim(w.action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS act FROM weblog w WHERE NOT EXISTS (SELECT 1 FROM bots b WHERE b.uid = w.uid)
), flagged AS (
    SELECT CAST(tstamp AS DATE) AS day, uid, visit_id, trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS act,
        EXISTS (SELECT 1 FROM bots b WHERE b.uid = w.uid) AS is_bot
    FROM weblog w
)
SELECT day, count(*)::BIGINT AS events,
    count(DISTINCT visit_id) FILTER (WHERE NOT is_bot)::BIGINT AS human_visits,
    count(DISTINCT uid) FILTER (WHERE NOT is_bot)::BIGINT AS human_users,
    count(*) FILTER (WHERE NOT is_bot AND act = 'adclick')::BIGINT AS human_adclicks,
    count(DISTINCT visit_id) FILTER (WHERE is_bot)::BIGINT AS bot_visits,
    CASE WHEN count(DISTINCT visit_id) FILTER (WHERE NOT is_bot) > 0 THEN
        (count(*) FILTER (WHERE NOT is_bot AND act = 'adclick'))::DOUBLE / count(DISTINCT visit_id) FILTER (WHERE NOT is_bot) END AS ctr
FROM flagged GROUP BY day
