SELECT row_number() OVER (ORDER BY CAST(src AS VARCHAR))::INTEGER AS position, src
FROM (SELECT DISTINCT src FROM click_pairs)
QUALIFY position <= 100000
