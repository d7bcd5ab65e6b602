-- The class balance of the labelled plays.
SELECT target, count(*) AS n_plays,
    (SELECT count(*) FROM train_plays) AS n_total,
    count(*) / (SELECT count(*) FROM train_plays) AS share,
    (SELECT avg(target) FROM train_plays) AS replay_ratio
FROM train_plays GROUP BY target
