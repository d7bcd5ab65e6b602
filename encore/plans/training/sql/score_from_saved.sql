-- Each test play's features as the stored model defines them, walked down all its trees.
WITH RECURSIVE plays AS (
    SELECT * FROM (SELECT * FROM train_plays UNION ALL BY NAME SELECT * FROM test_plays)
    LEFT JOIN members USING (msno) LEFT JOIN songs USING (song_id)
),
texts AS (
    SELECT id, song_id, bd, MAP {'song_length': song_length, 'language': language} AS numbers,
        MAP {
            'msno': msno, 'song_id': song_id, 'source_system_tab': source_system_tab, 'source_type': source_type,
            'source_screen_name': source_screen_name, 'city': city::VARCHAR, 'gender': gender, 'bd': bd::VARCHAR,
            'registered_via': registered_via::VARCHAR, 'genre_ids': genre_ids, 'artist_name': artist_name,
            'composer': composer, 'lyricist': lyricist
        } AS tokens
    FROM plays
),
cells AS (
    SELECT id, song_id, bd, feature_no, numbers[source_columns[1]] AS number,
        coalesce(tokens[source_columns[1]], 'unknown') AS token,
        count(*) OVER (PARTITION BY feature_no, token, coalesce(tokens[source_columns[-1]], 'unknown')) AS sharing
    FROM texts, booster_features
    QUALIFY id IS NOT NULL
),
features AS MATERIALIZED (
    SELECT id, feature_no,
        CASE kind
            WHEN 'code' THEN code
            WHEN 'count' THEN sharing
            WHEN 'number' THEN if(isnan(number), NULL, number)
            WHEN 'age' THEN if(bd BETWEEN 10 AND 80, bd, base_value)
            ELSE if(vec IS NULL, NULL, base_value + list_dot_product(weights::DOUBLE[], vec::DOUBLE[]))
        END AS value
    FROM cells JOIN booster_features USING (feature_no)
    LEFT JOIN (SELECT DISTINCT * FROM booster_dictionaries) USING (feature_name, token)
    LEFT JOIN song_text_vectors USING (song_id)
),
walk AS (
    SELECT id, tree_no, node_no FROM test_plays, booster_nodes WHERE node_no = 0
    UNION ALL
    SELECT id, tree_no, if(
        CASE
            WHEN value IS NULL THEN missing_left
            WHEN len(left_codes) > 0 THEN list_contains(left_codes::DOUBLE[], value)
            ELSE value <= threshold
        END, left_no, right_no)
    FROM walk JOIN booster_nodes USING (tree_no, node_no) JOIN features USING (id, feature_no)
),
logits AS (SELECT id, sum(leaf_value) AS logit FROM walk JOIN booster_nodes USING (tree_no, node_no) GROUP BY id)
SELECT id, count_if(value IS NULL)::INTEGER AS n_missing, 1 / (1 + exp(-logit)) AS score
FROM features JOIN logits USING (id)
GROUP BY id, logit
