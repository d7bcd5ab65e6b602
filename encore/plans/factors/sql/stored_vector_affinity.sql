-- The dot product of each play's stored user and song vectors, and the user's first values.
WITH plays AS (
    SELECT 1 AS is_train, row_no AS row_id, * EXCLUDE (row_no) FROM train_plays
    UNION ALL BY NAME
    SELECT 0 AS is_train, id AS row_id, * EXCLUDE (id) FROM test_plays
),
vectors AS (SELECT field_name, token, vec::DOUBLE[] AS vec FROM model_embeddings WHERE model_name = 'neumf')
SELECT is_train, row_id,
    CASE WHEN users.vec IS NOT NULL AND items.vec IS NOT NULL THEN list_dot_product(users.vec, items.vec) END
        AS affinity,
    users.vec[1] AS member_component_0,
    users.vec[2] AS member_component_1,
    users.vec[3] AS member_component_2,
    users.vec[4] AS member_component_3,
    users.vec[5] AS member_component_4
FROM plays
LEFT JOIN vectors users ON users.field_name = 'gmf_user' AND users.token = msno
LEFT JOIN vectors items ON items.field_name = 'gmf_song' AND items.token = song_id
