WITH ev AS (
    SELECT DISTINCT uid, tstamp, trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS a FROM weblog
), ranked AS (
    SELECT uid, tstamp, a, row_number() OVER (PARTITION BY uid ORDER BY tstamp, a) AS rn FROM ev
), bots AS (
    SELECT f.uid FROM ranked f JOIN ranked s ON f.uid = s.uid AND f.rn = 1 AND s.rn = 2
    WHERE f.a = 'landed' AND s.a = 'adclick' AND epoch_us(s.tstamp) - epoch_us(f.tstamp) <= 11000000
), human AS (
    SELECT w.*, trim(w.action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS act FROM weblog w WHERE NOT EXISTS (SELECT 1 FROM bots b WHERE b.uid = w.uid)
), armed AS (
    SELECT *,
        CASE WHEN len(experiments) = 2 AND coalesce((experiments[1] IN (1, 2) AND experiments[2] IN (3, 4))
                  OR (experiments[1] IN (3, 4) AND experiments[2] IN (1, 2)), false)
             THEN least(experiments[1], experiments[2]) END AS arm_a,
        CASE WHEN len(experiments) = 2 AND coalesce((experiments[1] IN (1, 2) AND experiments[2] IN (3, 4))
                  OR (experiments[1] IN (3, 4) AND experiments[2] IN (1, 2)), false)
             THEN greatest(experiments[1], experiments[2]) END AS arm_b
    FROM human
)
SELECT g.arm, count(DISTINCT h.uid)::BIGINT AS users, count(DISTINCT h.visit_id)::BIGINT AS visits,
    count(*) FILTER (WHERE h.act = 'landed')::BIGINT AS landings,
    count(*) FILTER (WHERE h.act = 'signup')::BIGINT AS signups,
    count(*) FILTER (WHERE h.act = 'order')::BIGINT AS orders,
    CASE WHEN count(*) FILTER (WHERE h.act = 'landed') > 0 THEN
        (count(*) FILTER (WHERE h.act = 'signup'))::DOUBLE / count(*) FILTER (WHERE h.act = 'landed') END AS signups_per_landing,
    CASE WHEN count(DISTINCT h.visit_id) > 0 THEN
        (count(*) FILTER (WHERE h.act = 'order'))::DOUBLE / count(DISTINCT h.visit_id) END AS orders_per_visit
FROM (VALUES (1), (2), (3), (4)) g(arm)
LEFT JOIN armed h ON h.arm_a = g.arm OR h.arm_b = g.arm
GROUP BY g.arm
