-- Every play's eight coded fields, repaired age and credit text.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
)
SELECT is_train, row_id,
    dense_rank() OVER (ORDER BY msno) - 1 AS msno,
    dense_rank() OVER (ORDER BY song_id) - 1 AS song_id,
    (dense_rank() OVER (ORDER BY coalesce(source_system_tab::VARCHAR, 'unknown')) - 1)::INTEGER AS source_system_tab,
    (dense_rank() OVER (ORDER BY coalesce(source_screen_name::VARCHAR, 'unknown')) - 1)::INTEGER AS source_screen_name,
    (dense_rank() OVER (ORDER BY coalesce(source_type::VARCHAR, 'unknown')) - 1)::INTEGER AS source_type,
    (dense_rank() OVER (ORDER BY coalesce(city::VARCHAR, 'unknown')) - 1)::INTEGER AS city,
    (dense_rank() OVER (ORDER BY coalesce(gender::VARCHAR, 'unknown')) - 1)::INTEGER AS gender,
    (dense_rank() OVER (ORDER BY coalesce(registered_via::VARCHAR, 'unknown')) - 1)::INTEGER AS registered_via,
    if(bd BETWEEN 10 AND 80, bd, floor(avg(bd) FILTER (is_train = 1 AND bd BETWEEN 10 AND 80) OVER ()))::INTEGER AS bd,
    concat_ws(' ', coalesce(artist_name, 'unknown'), coalesce(composer, 'unknown'), coalesce(lyricist, 'unknown'))
        AS text_feat,
    target
FROM plays LEFT JOIN members USING (msno) LEFT JOIN songs USING (song_id)
