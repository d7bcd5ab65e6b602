-- The log by user and then by time.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
)
SELECT row_number() OVER (ORDER BY msno, is_train DESC, row_id) - 1 AS line_no, msno, is_train, row_id, song_id
FROM plays
