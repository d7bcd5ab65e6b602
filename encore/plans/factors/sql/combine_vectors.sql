-- Each test play's user times song vector, user vector plus member offset, and joined source vectors.
WITH tokens AS (
    SELECT id,
        unnest(['gmf_user', 'gmf_song', 'mlp_user', 'source_system_tab', 'source_screen_name', 'source_type', 'city',
            'gender', 'registered_via']) AS name,
        unnest([msno, song_id, msno, source_system_tab, source_screen_name, source_type, city::VARCHAR, gender,
            registered_via::VARCHAR]) AS value,
        unnest([64, 64, 64, 8, 8, 8, 8, 4, 4]) AS width,
        unnest(range(9)) AS place
    FROM test_plays LEFT JOIN members USING (msno)
),
vectors AS (
    SELECT id, list(coalesce(vec::DOUBLE[], repeat([0::DOUBLE], width)) ORDER BY place) AS v
    FROM tokens
    LEFT JOIN model_embeddings ON model_name = 'neumf' AND field_name = name AND token = coalesce(value, 'unknown')
    GROUP BY id
)
SELECT id,
    list(v[1][unit_no + 1] * v[2][unit_no + 1] ORDER BY unit_no) AS product_vec,
    list(v[3][unit_no + 1] + bias + list_dot_product(weights::DOUBLE[], flatten(v[7:9])) ORDER BY unit_no) AS user_vec,
    any_value(flatten(v[4:6])) AS source_vec
FROM vectors JOIN model_layers ON model_name = 'neumf' AND layer_name = 'meta'
GROUP BY id
