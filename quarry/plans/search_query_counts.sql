SELECT trim(query, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)) AS query, count(*)::BIGINT AS events,
    count(DISTINCT visit_id)::BIGINT AS visits, count(DISTINCT campaign)::BIGINT AS campaigns
FROM weblog WHERE query IS NOT NULL GROUP BY 1
