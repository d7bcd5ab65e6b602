-- Plays per user and song, before and after the later period.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
)
SELECT msno, song_id, count(*) FILTER (is_train = 1) AS n_before, count(*) AS n_plays,
    CASE WHEN n_before = 0 THEN 'inserted' WHEN n_before < n_plays THEN 'updated' ELSE 'kept' END AS change_type
FROM plays GROUP BY msno, song_id
