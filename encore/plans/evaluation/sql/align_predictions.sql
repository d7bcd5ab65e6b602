-- Every test id once, with its score or 0.5.
SELECT id, row_number() OVER (ORDER BY id) - 1 AS line_no, coalesce(score, 0.5) AS target, score IS NOT NULL AS scored
FROM test_plays LEFT JOIN (SELECT DISTINCT id, target AS score FROM test_scores WHERE NOT isnan(target)) USING (id)
