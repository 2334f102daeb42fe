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
), pops AS (
    SELECT 'signups' AS metric, (count(*) FILTER (WHERE act = 'signup' AND arm_a IN (1, 2)))::BIGINT AS population FROM armed
    UNION ALL
    SELECT 'orders', (count(*) FILTER (WHERE act = 'order' AND arm_b IN (3, 4)))::BIGINT FROM armed
), sized AS (
    SELECT metric, population,
        CASE WHEN population > 0 THEN ceil((2.57 * 2.57 * 0.25 / 0.0001) / (1 + ((2.57 * 2.57 * 0.25 / 0.0001) - 1) / population))::BIGINT END AS sample_size
    FROM pops
)
SELECT metric, population, sample_size,
    CASE WHEN population > 0 THEN ceil(sample_size / (population / 15.0))::BIGINT END AS days
FROM sized
