WITH e AS (SELECT DISTINCT src, dst FROM follow_edges WHERE src <> dst),
s AS (SELECT DISTINCT src FROM click_pairs),
c AS (
    SELECT s.src, g.dst, count(*) AS common FROM s JOIN e USING (src) JOIN e g ON g.src = e.dst
    WHERE g.dst <> s.src AND NOT EXISTS (SELECT 1 FROM e f WHERE f.src = s.src AND f.dst = g.dst)
    GROUP BY s.src, g.dst
),
f AS (SELECT dst, count(*) AS followers FROM e GROUP BY dst),
r AS (SELECT c.*, f.followers, row_number() OVER (PARTITION BY c.src ORDER BY common DESC, followers DESC, c.dst) AS position
    FROM c JOIN f USING (dst))
SELECT src, position::INTEGER AS position, dst, common::BIGINT AS common, followers::BIGINT AS followers FROM r WHERE position <= 10
