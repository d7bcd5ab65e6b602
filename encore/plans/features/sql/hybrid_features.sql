-- Every play's popularity counts and its user's preference counts.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
),
catalogue AS (
    SELECT * REPLACE (
        if(isnan(song_length), NULL, song_length) AS song_length,
        if(isnan(language), NULL, language) AS language
    )
    FROM songs
)
SELECT is_train, row_id, song_length, language,
    count(*) OVER (PARTITION BY song_id) AS song_id_count,
    count(*) OVER (PARTITION BY msno) AS msno_count,
    count(*) OVER (PARTITION BY coalesce(artist_name, 'unknown')) AS artist_name_count,
    count(*) OVER (PARTITION BY coalesce(source_type, 'unknown')) AS source_type_count,
    count(*) OVER (PARTITION BY coalesce(source_screen_name, 'unknown')) AS source_screen_name_count,
    count(*) OVER (PARTITION BY msno, coalesce(artist_name, 'unknown')) AS msno_artist_name_count,
    count(*) OVER (PARTITION BY msno, coalesce(genre_ids, 'unknown')) AS msno_genre_ids_count,
    count(*) OVER (PARTITION BY msno, coalesce(source_type, 'unknown')) AS msno_source_type_count,
    count(*) OVER (PARTITION BY msno, coalesce(source_system_tab, 'unknown')) AS msno_source_system_tab_count
FROM plays LEFT JOIN catalogue USING (song_id)
