WITH ev AS (
    SELECT DISTINCT uid, tstamp, trim(action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS a FROM weblog
), ranked AS (
    SELECT uid, tstamp, a, row_number() OVER (PARTITION BY uid ORDER BY tstamp, a) AS rn FROM ev
), bots AS (
    SELECT f.uid FROM ranked f JOIN ranked s ON f.uid = s.uid AND f.rn = 1 AND s.rn = 2
    WHERE f.a = 'landed' AND s.a = 'adclick' AND epoch_us(s.tstamp) - epoch_us(f.tstamp) <= 11000000
), human AS (
    SELECT w.*, trim(w.action, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS act FROM weblog w WHERE NOT EXISTS (SELECT 1 FROM bots b WHERE b.uid = w.uid)
), visits AS (
    SELECT uid, visit_id, min(tstamp) AS t0 FROM human GROUP BY ALL
), firsts AS (
    SELECT uid, visit_id, t0 FROM visits QUALIFY row_number() OVER (PARTITION BY uid ORDER BY t0, visit_id) = 1
), brought AS (
    SELECT h.uid, h.campaign FROM human h JOIN firsts f ON h.uid = f.uid AND h.visit_id = f.visit_id AND h.campaign IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY h.uid ORDER BY h.tstamp, h.campaign) = 1
), users AS (
    SELECT f.uid, f.t0, b.campaign, ((epoch_us((SELECT max(tstamp) FROM weblog)) - epoch_us(f.t0)) // 604800000000)::INT AS weeks
    FROM firsts f LEFT JOIN brought b ON f.uid = b.uid
), entered AS (
    SELECT u.uid, u.campaign, w.week FROM users u JOIN (SELECT unnest(range(0, 60))::INT AS week) w ON w.week < u.weeks
), active AS (
    SELECT h.uid, ((epoch_us(h.tstamp) - epoch_us(u.t0)) // 604800000000)::INT AS week,
        count(DISTINCT CASE WHEN h.act = 'order' THEN h.visit_id || '/' || h.tstamp::VARCHAR END) AS orders
    FROM human h JOIN users u ON h.uid = u.uid GROUP BY ALL
)
SELECT e.campaign, e.week, count(*)::BIGINT AS users, count(a.orders)::BIGINT AS returned, coalesce(sum(a.orders), 0)::BIGINT AS orders,
    (count(a.orders) / count(*))::DOUBLE AS return_rate, (coalesce(sum(a.orders), 0) / count(*))::DOUBLE AS orders_per_user
FROM entered e LEFT JOIN active a ON e.uid = a.uid AND e.week = a.week GROUP BY ALL
