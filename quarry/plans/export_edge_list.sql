SELECT CAST(src AS VARCHAR) || ' ' || CAST(dst AS VARCHAR) AS line FROM follow_edges
