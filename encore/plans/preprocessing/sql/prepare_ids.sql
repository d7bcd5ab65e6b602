-- Every play with its log position and dense codes.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
)
SELECT is_train, row_id,
    row_number() OVER (ORDER BY is_train DESC, row_id) - 1 AS seq,
    dense_rank() OVER (ORDER BY msno) - 1 AS msno,
    dense_rank() OVER (ORDER BY song_id) - 1 AS song_id,
    (dense_rank() OVER (ORDER BY coalesce(source_system_tab, 'nan')) - 1)::INTEGER AS source_system_tab,
    (dense_rank() OVER (ORDER BY coalesce(source_screen_name, 'nan')) - 1)::INTEGER AS source_screen_name,
    (dense_rank() OVER (ORDER BY coalesce(source_type, 'nan')) - 1)::INTEGER AS source_type,
    target
FROM plays
