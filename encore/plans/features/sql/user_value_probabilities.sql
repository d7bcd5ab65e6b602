-- How typical each play's values are for its user, missing values left out.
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
SELECT is_train, row_id,
    nullif(count(source_system_tab) OVER (PARTITION BY msno, source_system_tab), 0)
        / count(source_system_tab) OVER (PARTITION BY msno) AS msno_source_system_tab_prob,
    nullif(count(source_screen_name) OVER (PARTITION BY msno, source_screen_name), 0)
        / count(source_screen_name) OVER (PARTITION BY msno) AS msno_source_screen_name_prob,
    nullif(count(source_type) OVER (PARTITION BY msno, source_type), 0)
        / count(source_type) OVER (PARTITION BY msno) AS msno_source_type_prob,
    nullif(count(artist_name) OVER (PARTITION BY msno, artist_name), 0)
        / count(artist_name) OVER (PARTITION BY msno) AS msno_artist_name_prob,
    nullif(count(language) OVER (PARTITION BY msno, language), 0)
        / count(language) OVER (PARTITION BY msno) AS msno_language_prob
FROM plays LEFT JOIN catalogue USING (song_id)
