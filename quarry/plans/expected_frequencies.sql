WITH cells AS (
    SELECT CAST(tstamp AS DATE) AS day,
           least(experiments[1], experiments[2]) AS arm_a,
           greatest(experiments[1], experiments[2]) AS arm_b,
           trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS act
    FROM weblog
    WHERE len(experiments) = 2
      AND coalesce((experiments[1] IN (1, 2) AND experiments[2] IN (3, 4))
                   OR (experiments[1] IN (3, 4) AND experiments[2] IN (1, 2)), false)
      AND trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) IN ('landed', 'signup', 'order')
), days AS (SELECT day, count(*) AS n FROM cells GROUP BY day),
grid AS (
    SELECT d.day, d.n, a.arm_a, b.arm_b, c.act
    FROM days d, (VALUES (1), (2)) a(arm_a), (VALUES (3), (4)) b(arm_b),
         (VALUES ('landed'), ('signup'), ('order')) c(act)
),
obs AS (SELECT day, arm_a, arm_b, act, count(*) AS o FROM cells GROUP BY ALL),
ma AS (SELECT day, arm_a, count(*) AS t FROM cells GROUP BY ALL),
mb AS (SELECT day, arm_b, count(*) AS t FROM cells GROUP BY ALL),
mc AS (SELECT day, act, count(*) AS t FROM cells GROUP BY ALL)
SELECT g.day, g.arm_a::INTEGER AS arm_a, g.arm_b::INTEGER AS arm_b, g.act AS action,
       coalesce(o.o, 0)::BIGINT AS observed,
       coalesce(ma.t, 0)::DOUBLE * coalesce(mb.t, 0) * coalesce(mc.t, 0) / (g.n::DOUBLE * g.n) AS expected
FROM grid g
LEFT JOIN obs o ON o.day = g.day AND o.arm_a = g.arm_a AND o.arm_b = g.arm_b AND o.act = g.act
LEFT JOIN ma ON ma.day = g.day AND ma.arm_a = g.arm_a
LEFT JOIN mb ON mb.day = g.day AND mb.arm_b = g.arm_b
LEFT JOIN mc ON mc.day = g.day AND mc.act = g.act
