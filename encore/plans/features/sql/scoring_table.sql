-- The test plays with codes over unpruned dimensions, previous song and popularity.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
),
user_codes AS (
    SELECT msno, row_number() OVER (ORDER BY msno) - 1 AS user_code
    FROM (SELECT msno FROM plays UNION SELECT msno FROM members)
),
song_codes AS (
    SELECT song_id, row_number() OVER (ORDER BY song_id) - 1 AS song_code
    FROM (SELECT song_id FROM plays UNION SELECT song_id FROM songs)
),
described AS (
    SELECT song_id, if(isnan(song_length), NULL, song_length) AS length,
        dense_rank() OVER (ORDER BY coalesce(artist_name, 'Unknown')) - 1 AS artist,
        count(*) OVER (PARTITION BY coalesce(artist_name, 'Unknown')) AS artist_songs
    FROM songs
)
SELECT row_id AS id, user_code::INTEGER AS msno, song_code::INTEGER AS song_id,
    (dense_rank() OVER (ORDER BY coalesce(source_system_tab, 'nan')) - 1)::INTEGER AS source_system_tab,
    (dense_rank() OVER (ORDER BY coalesce(source_screen_name, 'nan')) - 1)::INTEGER AS source_screen_name,
    (dense_rank() OVER (ORDER BY coalesce(source_type, 'nan')) - 1)::INTEGER AS source_type,
    coalesce(
        lag(song_code) OVER (PARTITION BY user_code ORDER BY is_train DESC, row_id), max(song_code) OVER () + 1
    )::INTEGER AS before_song_id,
    coalesce(bd, 0) AS bd,
    if(members.msno IS NULL, 0, ln(1 + count(*) OVER (PARTITION BY user_code)))::FLOAT AS user_cnt,
    coalesce(length, 0)::FLOAT AS song_length,
    coalesce(artist, 0)::INTEGER AS artist_name,
    if(artist IS NULL, 0, ln(1 + count(*) OVER (PARTITION BY song_code)))::FLOAT AS song_cnt,
    coalesce(ln(1 + artist_songs), 0)::FLOAT AS artist_cnt
FROM plays
JOIN user_codes USING (msno)
JOIN song_codes USING (song_id)
LEFT JOIN members USING (msno)
LEFT JOIN described USING (song_id)
QUALIFY is_train = 0
