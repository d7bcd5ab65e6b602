-- Each song's code, first play and credit text.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
)
SELECT song_id, dense_rank() OVER (ORDER BY song_id) - 1 AS song_code, is_train, row_id, msno, source_type,
    concat_ws(' ', coalesce(artist_name, 'unknown'), coalesce(composer, 'unknown'), coalesce(lyricist, 'unknown'))
        AS text_feat
FROM plays LEFT JOIN songs USING (song_id)
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY is_train DESC, row_id) = 1
