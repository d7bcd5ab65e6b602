-- Plays per user and song, and per user and first artist.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
),
artists AS (
    SELECT song_id,
        regexp_replace(regexp_extract(coalesce(artist_name, 'nan'), '^[^|/\\;]*'),
            '^[\t-\r\x{85}\p{Z}]+|[\t-\r\x{85}\p{Z}]+$', '', 'g') AS artist
    FROM songs
)
SELECT 'song' AS matrix_name, msno, song_id AS item, count(*) AS n_plays FROM plays GROUP BY msno, song_id
UNION ALL
SELECT 'artist', msno, item, count(*)
FROM (SELECT msno, coalesce(artist, min(artist) OVER (), 'nan') AS item FROM plays LEFT JOIN artists USING (song_id))
GROUP BY msno, item
