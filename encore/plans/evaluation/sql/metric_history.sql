-- The last logged value of each metric at each iteration.
WITH cells AS (
    SELECT *, unnest(['logloss', 'auc']) AS metric, unnest([fields[2], fields[3]]) AS text
    FROM (SELECT *, string_split(line_text, chr(9)) AS fields FROM metric_log_lines)
    WHERE regexp_full_match(fields[1], '[0-9]{1,9}')
)
SELECT run_id, segment_no, split_name, try_cast(fields[1] AS INTEGER) AS iteration, metric,
    arg_max(try_cast(text AS DOUBLE), line_no) AS metric_value
FROM cells
WHERE regexp_full_match(text, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') AND isfinite(try_cast(text
    AS DOUBLE))
GROUP BY ALL
