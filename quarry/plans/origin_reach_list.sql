WITH e AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst),
s AS (SELECT DISTINCT src FROM click_pairs),
r AS (
    SELECT s.src, e.dst FROM s JOIN e USING (src)
    UNION
    SELECT s.src, g.dst FROM s JOIN e USING (src) JOIN e g ON g.src = e.dst WHERE g.dst <> s.src
)
SELECT s.src, count(r.dst)::BIGINT AS reach FROM s LEFT JOIN r USING (src) GROUP BY s.src
