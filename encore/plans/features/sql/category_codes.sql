-- Thirteen categories of every play, ranked in each column's own order.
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
),
joined AS (SELECT * FROM plays LEFT JOIN members USING (msno) LEFT JOIN catalogue USING (song_id))
SELECT is_train, row_id,
    if(msno IS NULL, -1, dense_rank() OVER (ORDER BY msno NULLS LAST) - 1) AS msno,
    if(song_id IS NULL, -1, dense_rank() OVER (ORDER BY song_id NULLS LAST) - 1) AS song_id,
    if(source_system_tab IS NULL, -1, dense_rank() OVER (ORDER BY source_system_tab NULLS LAST) - 1)::INTEGER
        AS source_system_tab,
    if(source_screen_name IS NULL, -1, dense_rank() OVER (ORDER BY source_screen_name NULLS LAST) - 1)::INTEGER
        AS source_screen_name,
    if(source_type IS NULL, -1, dense_rank() OVER (ORDER BY source_type NULLS LAST) - 1)::INTEGER AS source_type,
    if(city IS NULL, -1, dense_rank() OVER (ORDER BY city NULLS LAST) - 1)::INTEGER AS city,
    if(gender IS NULL, -1, dense_rank() OVER (ORDER BY gender NULLS LAST) - 1)::INTEGER AS gender,
    if(registered_via IS NULL, -1, dense_rank() OVER (ORDER BY registered_via NULLS LAST) - 1)::INTEGER
        AS registered_via,
    if(language IS NULL, -1, dense_rank() OVER (ORDER BY language NULLS LAST) - 1)::INTEGER AS language,
    if(artist_name IS NULL, -1, dense_rank() OVER (ORDER BY artist_name NULLS LAST) - 1) AS artist_name,
    if(composer IS NULL, -1, dense_rank() OVER (ORDER BY composer NULLS LAST) - 1) AS composer,
    if(lyricist IS NULL, -1, dense_rank() OVER (ORDER BY lyricist NULLS LAST) - 1) AS lyricist,
    if(genre_ids IS NULL, -1, dense_rank() OVER (ORDER BY genre_ids NULLS LAST) - 1) AS genre_ids
FROM joined
