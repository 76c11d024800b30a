"""Reference SQL for the ``deliveries`` queries."""

from starcast.plans.common_sql import clip_sql

_PAIR_ID_PATTERN = "r([0-9]{1,18})_c([0-9]{1,18})"
_ID_COLUMNS = f"""
    try_cast(regexp_extract(text, '^{_PAIR_ID_PATTERN}', 1) AS BIGINT) AS user_id,
    try_cast(regexp_extract(text, '^{_PAIR_ID_PATTERN}', 2) AS BIGINT) AS movie_id"""

CLASSIFIED_RATING_LINES = f"""
judged AS (
    SELECT line_id, file_name, {_ID_COLUMNS},
           CASE WHEN text = '' THEN 'blank'
                WHEN text = 'Id,Prediction' THEN 'header'
                WHEN len(string_split(text, ',')) <> 2 THEN 'bad_shape'
                WHEN NOT regexp_matches(text, '^{_PAIR_ID_PATTERN},') THEN 'bad_id'
                WHEN NOT regexp_full_match(text, '{_PAIR_ID_PATTERN},[1-5]([.]0)?') THEN 'bad_rating'
                ELSE 'good' END AS verdict
    FROM (SELECT *, trim(line, ' ' || chr(13)) AS text FROM rating_lines)
)"""

REQUESTED_PAIRS = f"""
wanted AS (
    SELECT {_ID_COLUMNS}, count(*) AS n_lines
    FROM (SELECT trim(line, ' ' || chr(13)) AS text FROM template_lines)
    WHERE regexp_full_match(text, '{_PAIR_ID_PATTERN},[^,]*') GROUP BY ALL
)"""

SUBMISSION_ENTRIES = f"""
parsed AS (
    SELECT *, coalesce(regexp_full_match(text, '{_PAIR_ID_PATTERN}'), false) AS good_id,
           coalesce(isfinite(prediction), false) AS good_value, {_ID_COLUMNS}
    FROM (SELECT *, id AS text FROM submissions)
),
entries AS (
    SELECT run_name, user_id, movie_id, arg_max(prediction, row_id) AS original
    FROM parsed WHERE good_id AND good_value GROUP BY ALL
)"""

STRETCHED_ENTRIES = f"""{SUBMISSION_ENTRIES},
stretched AS (
    SELECT * EXCLUDE (mean), {clip_sql("(original - mean) * 1.2 + mean", low=0)} AS prediction
    FROM (SELECT *, avg(original) OVER (PARTITION BY run_name) AS mean FROM entries)
)"""

RATING_FILE_AUDIT = f"""WITH {CLASSIFIED_RATING_LINES},
decided AS (
    SELECT file_name, line_id,
           CASE WHEN verdict <> 'good' THEN verdict
                WHEN line_id = max(line_id) OVER (PARTITION BY verdict, user_id, movie_id)
                THEN 'kept' ELSE 'superseded' END AS verdict
    FROM judged
)
SELECT file_name, verdict, count(*) AS n_lines, min(line_id) AS first_line_id
FROM decided GROUP BY ALL"""

COMPARE_SUBMISSIONS = f"""WITH {SUBMISSION_ENTRIES},
runs AS (SELECT run_name, count(*) AS n FROM entries GROUP BY ALL),
gaps AS (
    SELECT a.run_name AS run_a, b.run_name AS run_b, abs(a.original - b.original) AS gap
    FROM entries a JOIN entries b USING (user_id, movie_id)
)
SELECT a.run_name AS run_a, b.run_name AS run_b, count(gap) AS n_both,
       a.n - count(gap) AS n_only_a, b.n - count(gap) AS n_only_b,
       min(gap) AS min_diff, avg(gap) AS mean_diff, max(gap) AS max_diff
FROM runs a JOIN runs b ON a.run_name < b.run_name
LEFT JOIN gaps ON gaps.run_a = a.run_name AND gaps.run_b = b.run_name
GROUP BY a.run_name, b.run_name, a.n, b.n"""

SUBMISSION_CHECK = f"""WITH {SUBMISSION_ENTRIES}, {REQUESTED_PAIRS},
of_rows AS (
    SELECT run_name, count(*) AS n_rows, count(*) FILTER (NOT good_id) AS n_bad_id,
           count(*) FILTER (good_id AND NOT good_value) AS n_bad_value
    FROM parsed GROUP BY ALL
)
SELECT run_name, n_rows, n_bad_id, n_bad_value,
       n_rows - n_bad_id - n_bad_value - count(original) AS n_repeated,
       count(original) AS n_entries,
       count(*) FILTER (original < 1 OR original > 5) AS n_out_of_range,
       count(original) - count(n_lines) AS n_unwanted,
       (SELECT count(*) FROM wanted) - count(n_lines) AS n_missing
FROM of_rows LEFT JOIN entries USING (run_name) LEFT JOIN wanted USING (user_id, movie_id)
GROUP BY run_name, n_rows, n_bad_id, n_bad_value"""

SUBMISSION_HISTOGRAM = f"""WITH {STRETCHED_ENTRIES},
binned AS (
    SELECT run_name, kind, least(floor(round(99 * (x + 1) / 7, 9)), 98)::INT AS bin
    FROM (
        SELECT run_name, 'original' AS kind, original AS x FROM stretched
        UNION ALL SELECT run_name, 'stretched', prediction FROM stretched
    ) WHERE x BETWEEN -1 AND 6
),
frame AS (
    SELECT run_name, bin::INT AS bin FROM (SELECT DISTINCT run_name FROM entries), range(99) b(bin)
)
SELECT run_name, bin, count(*) FILTER (kind = 'original') AS n_original,
       count(*) FILTER (kind = 'stretched') AS n_stretched
FROM frame LEFT JOIN binned USING (run_name, bin) GROUP BY ALL"""
