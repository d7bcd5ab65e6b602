-- Where early stopping ends each run, and its best step, for each patience.
WITH steps AS (
    SELECT run_id, split_name, segment_no, try_cast(fields[1] AS INTEGER) AS iteration,
        arg_max(try_cast(fields[3] AS DOUBLE), line_no) AS auc
    FROM (SELECT *, string_split(line_text, chr(9)) AS fields FROM metric_log_lines WHERE split_name = 'val')
    WHERE regexp_full_match(fields[1], '[0-9]{1,9}')
        AND regexp_full_match(fields[3], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast(fields[3] AS DOUBLE))
    GROUP BY ALL
),
numbered AS (
    SELECT run_id, auc, row_number() OVER curve AS step,
        auc > greatest(coalesce(max(auc) OVER (curve ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0), 0) AS gain
    FROM steps WINDOW curve AS (PARTITION BY run_id ORDER BY segment_no, iteration)
),
tracked AS (
    SELECT run_id, step, max(step) OVER (PARTITION BY run_id) AS last_step,
        max(step) FILTER (gain) OVER curve AS best_step, max(auc) FILTER (gain) OVER curve AS best_auc
    FROM numbered WINDOW curve AS (PARTITION BY run_id ORDER BY step)
)
SELECT run_id, patience, best_step::INTEGER AS best_step, best_auc, step::INTEGER AS stop_step,
    step - coalesce(best_step, 0) = patience AS stopped
FROM (SELECT *, unnest([3, 4, 50, 100]) AS patience FROM tracked)
WHERE step - coalesce(best_step, 0) = patience OR step = last_step
QUALIFY row_number() OVER (PARTITION BY run_id, patience ORDER BY step) = 1
