SELECT dst AS vertex, COUNT(*)::BIGINT AS in_degree FROM follow_edges GROUP BY dst
