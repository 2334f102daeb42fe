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
)
SELECT day, dimension, level, count(*)::BIGINT AS total FROM (
    SELECT day, 'arm_a' AS dimension, CAST(arm_a AS VARCHAR) AS level FROM cells
    UNION ALL SELECT day, 'arm_b', CAST(arm_b AS VARCHAR) FROM cells
    UNION ALL SELECT day, 'action', act FROM cells)
GROUP BY day, dimension, level
