-- Rows of the raw tables that are unmatched, unused or in need of repair.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
),
dated AS (
    SELECT *,
        CASE WHEN registration_init_time BETWEEN 10000000 AND 99999999
            THEN try_strptime(registration_init_time::VARCHAR, '%Y%m%d')::DATE END AS registered,
        CASE WHEN expiration_date BETWEEN 10000000 AND 99999999
            THEN try_strptime(expiration_date::VARCHAR, '%Y%m%d')::DATE END AS expires
    FROM members
),
repeated AS (SELECT song_id FROM song_extra_info GROUP BY song_id HAVING count(*) > 1)
SELECT 'train_plays' AS table_name, 'unknown_member' AS check_name, count(*) AS n_rows,
    count(*) FILTER (msno NOT IN (SELECT msno FROM members)) AS n_flagged FROM train_plays
UNION ALL SELECT 'train_plays', 'unknown_song', count(*),
    count(*) FILTER (song_id NOT IN (SELECT song_id FROM songs)) FROM train_plays
UNION ALL SELECT 'train_plays', 'missing_source', count(*),
    count(*) FILTER ((source_system_tab || source_screen_name || source_type) IS NULL) FROM train_plays
UNION ALL SELECT 'test_plays', 'unknown_member', count(*),
    count(*) FILTER (msno NOT IN (SELECT msno FROM members)) FROM test_plays
UNION ALL SELECT 'test_plays', 'unknown_song', count(*),
    count(*) FILTER (song_id NOT IN (SELECT song_id FROM songs)) FROM test_plays
UNION ALL SELECT 'test_plays', 'missing_source', count(*),
    count(*) FILTER ((source_system_tab || source_screen_name || source_type) IS NULL) FROM test_plays
UNION ALL SELECT 'members', 'never_played', count(*),
    count(*) FILTER (msno NOT IN (SELECT msno FROM plays)) FROM members
UNION ALL SELECT 'songs', 'never_played', count(*),
    count(*) FILTER (song_id NOT IN (SELECT song_id FROM plays)) FROM songs
UNION ALL SELECT 'song_extra_info', 'never_played', count(*),
    count(*) FILTER (song_id NOT IN (SELECT song_id FROM plays)) FROM song_extra_info
UNION ALL SELECT 'members', 'bad_age', count(*),
    count(*) FILTER (bd IS NULL OR bd <= 0 OR bd >= 75) FROM members
UNION ALL SELECT 'members', 'bad_date', count(*),
    count(*) FILTER (registered IS NULL OR expires IS NULL) FROM dated
UNION ALL SELECT 'songs', 'bad_length', count(*),
    count(*) FILTER (song_length IS NULL OR isnan(song_length) OR song_length < 0) FROM songs
UNION ALL SELECT 'songs', 'bad_genre', count(*),
    count(*) FILTER (NOT regexp_full_match(genre_ids, '[0-9]+([|][0-9]+)*')) FROM songs
UNION ALL SELECT 'song_extra_info', 'repeated_key', count(*),
    count(*) FILTER (song_id IN (SELECT song_id FROM repeated)) FROM song_extra_info
