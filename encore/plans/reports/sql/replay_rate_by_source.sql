-- Source types ranked by replay rate.
SELECT source_type, count(*) AS n_plays, sum(target) / count(*) AS replay_rate,
    (SELECT avg(target) FROM train_plays) AS overall_rate,
    row_number() OVER (ORDER BY sum(target) / count(*) DESC, source_type)::INTEGER AS rank_no
FROM train_plays WHERE source_type IS NOT NULL GROUP BY source_type
