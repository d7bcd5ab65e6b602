-- Replays and non-replays for the ten commonest tabs and for each gender.
(
    SELECT 'source_system_tab' AS dimension, source_system_tab AS category,
        count(*) FILTER (target = 1) AS n_replay, count(*) FILTER (target = 0) AS n_no_replay
    FROM train_plays WHERE source_system_tab IS NOT NULL
    GROUP BY source_system_tab ORDER BY count(*) DESC, source_system_tab LIMIT 10
)
UNION ALL
SELECT 'gender', gender, count(*) FILTER (target = 1), count(*) FILTER (target = 0)
FROM train_plays JOIN members USING (msno) WHERE gender IS NOT NULL GROUP BY gender
