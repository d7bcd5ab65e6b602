-- Played songs with coded genres, credits and language.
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
codes AS (
    SELECT song_id, row_number() OVER (ORDER BY song_id) - 1 AS song_code FROM (SELECT DISTINCT song_id FROM plays)
),
kept AS (
    SELECT *,
        coalesce(try_cast(string_split(genre_ids, '|')[1] AS BIGINT), 0) AS genre_1,
        coalesce(try_cast(string_split(genre_ids, '|')[2] AS BIGINT), 0) AS genre_2,
        coalesce(try_cast(string_split(genre_ids, '|')[3] AS BIGINT), 0) AS genre_3,
        regexp_replace(regexp_extract(coalesce(artist_name, 'nan'), '^[^|/\\;]*'),
            '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS first_artist_name,
        regexp_replace(regexp_extract(coalesce(composer, 'nan'), '^[^|/\\;]*'),
            '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS first_composer,
        regexp_replace(regexp_extract(coalesce(lyricist, 'nan'), '^[^|/\\;]*'),
            '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS first_lyricist
    FROM catalogue JOIN codes USING (song_id)
),
genres AS (
    SELECT genre, (row_number() OVER (ORDER BY genre) - 1)::INTEGER AS code
    FROM (SELECT DISTINCT unnest([genre_1, genre_2, genre_3]) AS genre FROM kept)
),
coded AS (
    SELECT song_id, song_code, song_length,
        g1.code AS first_genre_id, g2.code AS second_genre_id, g3.code AS third_genre_id,
        len(string_split(coalesce(genre_ids, ''), '|'))::INTEGER AS genre_id_cnt,
        dense_rank() OVER (ORDER BY first_artist_name) - 1 AS artist_name,
        dense_rank() OVER (ORDER BY first_composer) - 1 AS composer,
        dense_rank() OVER (ORDER BY first_lyricist) - 1 AS lyricist,
        (dense_rank() OVER (ORDER BY coalesce(language, -1)::VARCHAR) - 1)::INTEGER AS language,
        (len(regexp_extract_all(coalesce(artist_name, ''), 'and|,| feat|&')) + 1)::INTEGER AS artist_cnt,
        (len(regexp_extract_all(coalesce(composer, ''), '[|/\\;]')) + 1)::INTEGER AS composer_cnt,
        (len(regexp_extract_all(coalesce(lyricist, ''), '[|/\\;]')) + 1)::INTEGER AS lyricist_cnt,
        contains(coalesce(artist_name, ''), ' feat')::INTEGER AS is_featured
    FROM kept
    JOIN genres g1 ON g1.genre = genre_1
    JOIN genres g2 ON g2.genre = genre_2
    JOIN genres g3 ON g3.genre = genre_3
)
SELECT * FROM coded
