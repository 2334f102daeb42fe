SELECT vertex, SUM(o)::BIGINT AS out_degree, SUM(i)::BIGINT AS in_degree
FROM (SELECT src AS vertex, 1 AS o, 0 AS i FROM follow_edges
      UNION ALL SELECT dst, 0, 1 FROM follow_edges)
GROUP BY vertex
