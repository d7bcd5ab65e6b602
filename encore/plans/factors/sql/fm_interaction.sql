-- The dot products of all pairs of a play's field vectors, added up with and without user and song.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
),
tokens AS (
    SELECT is_train, row_id,
        unnest(['msno', 'song_id', 'source_system_tab', 'source_screen_name', 'source_type', 'city', 'gender',
            'registered_via', 'genre']) AS field_name,
        unnest([msno, song_id, source_system_tab, source_screen_name, source_type, city::VARCHAR, gender,
            registered_via::VARCHAR, string_split(genre_ids, '|')[1]]) AS value
    FROM plays LEFT JOIN members USING (msno) LEFT JOIN songs USING (song_id)
),
vectors AS (
    SELECT is_train, row_id, field_name, vec::DOUBLE[] AS vec, field_name NOT IN ('msno', 'song_id') AS is_side
    FROM (SELECT *, coalesce(value, 'unknown') AS token FROM tokens) JOIN model_embeddings USING (field_name, token)
    WHERE model_name = 'deepfm'
),
pairs AS (
    SELECT is_train, row_id, list_dot_product(a.vec, b.vec) AS product, a.is_side AND b.is_side AS is_side
    FROM vectors a JOIN vectors b USING (is_train, row_id)
    WHERE a.field_name < b.field_name
)
SELECT is_train, row_id, coalesce(sum(product), 0) AS fm_term, coalesce(sum(product) FILTER (is_side), 0) AS side_term
FROM plays LEFT JOIN pairs USING (is_train, row_id)
GROUP BY ALL
