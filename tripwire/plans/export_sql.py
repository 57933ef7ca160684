"""Reference SQL (DuckDB dialect) for the export-line jobs, written independently
of the DataFrame plans.  Each constant computes the result of the job of the same
name over a view ``reading_lines`` (and ``libsvm_lines``).

DuckDB's cast does not take Java's trailing d/f suffix, so the SQL strips it
after the same validating pattern.
"""

# A number under Java's parsing rules, padded by characters up to U+0020.
JAVA_NUMBER_RE = r"^[\x00-\x20]*([+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?[dDfF]?))[\x00-\x20]*$"


def _field(i: int) -> str:
    tok = f"regexp_extract(coalesce(fs[{i + 1}], ''), '{JAVA_NUMBER_RE}', 1)"
    return (f"CASE WHEN {tok} = '' THEN NULL "
            f"ELSE TRY_CAST(regexp_replace({tok}, '[dDfF]$', '') AS DOUBLE) END AS x{i}")


# Every line with its six parsed fields (null when not a number).
PARSED_LINES_CTE = (
    "WITH sp AS (SELECT line_id, file_name, line_no, value, string_split(value, ',') AS fs "
    "FROM reading_lines),\n"
    "parsed AS (SELECT line_id, file_name, line_no, value, len(fs) AS nf, "
    + ", ".join(_field(i) for i in range(6))
    + " FROM sp),\n"
    "ok AS (SELECT line_id, file_name, line_no, [x0, x1, x2, x3, x4] AS features, x5 AS label "
    "FROM parsed WHERE nf >= 6 AND x0 IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL "
    "AND x3 IS NOT NULL AND x4 IS NOT NULL AND x5 IS NOT NULL),\n"
    "loaded AS (SELECT * FROM ok WHERE label IN (0, 1)),\n"
    "keyed AS (SELECT *, CAST(('0x' || substr(md5('11:' || line_id), 1, 8)) AS BIGINT) / 4294967296.0 AS u "
    "FROM loaded)\n"
)

INGEST_READING_LINES_SQL = PARSED_LINES_CTE + """
SELECT line_id, file_name, line_no, features, label FROM loaded
"""

LABEL_COUNTS_SQL = PARSED_LINES_CTE + """
SELECT split_part(file_name, '/', 1) AS file_group, label, CAST(count(*) AS BIGINT) AS n,
       label IN (0, 1) AS allowed
FROM ok GROUP BY 1, 2
"""

PREVIEW_EXAMPLES_SQL = PARSED_LINES_CTE + """
SELECT line_id, features, label FROM loaded ORDER BY line_id LIMIT 20
"""

SPLIT_KEYED_SQL = PARSED_LINES_CTE + """
SELECT line_id, CASE WHEN u < 0.6 THEN 'train' ELSE 'test' END AS part FROM keyed
"""

SPLIT_HOLDOUT_SQL = PARSED_LINES_CTE + """
SELECT line_id, features, label, CASE WHEN u < 0.7 THEN 'train' ELSE 'test' END AS part FROM keyed
"""

SAMPLE_BERNOULLI_SQL = PARSED_LINES_CTE + """
SELECT line_id, features, label FROM keyed WHERE u < 0.6
"""

SUBTRACT_ROWS_SQL = PARSED_LINES_CTE + """,
smp AS (SELECT DISTINCT features, label FROM keyed WHERE u < 0.6)
SELECT features, label, line_id FROM keyed k
WHERE NOT EXISTS (SELECT 1 FROM smp s WHERE s.features = k.features AND s.label = k.label)
"""

# LIBSVM: trimmed, split on runs of spaces; label then index:value pairs with
# indices 1..5 strictly ascending; absent indices are 0.
INGEST_LIBSVM_LINES_SQL = r"""
WITH t AS (SELECT line_id, file_name, regexp_replace(value, '^\s+|\s+$', '', 'g') AS v FROM libsvm_lines),
k AS (SELECT line_id, file_name, string_split_regex(v, ' +') AS tok FROM t WHERE v <> '' AND NOT starts_with(v, '#')),
lab AS (SELECT line_id, file_name, tok,
          regexp_extract(tok[1], '""" + JAVA_NUMBER_RE + r"""', 1) AS ltok FROM k),
pairs AS (SELECT line_id, file_name, ltok, list_transform(tok[2:], lambda x: string_split(x, ':')) AS ps FROM lab),
iv AS (SELECT line_id, file_name, ltok, ps,
          list_transform(ps, lambda p: CASE WHEN len(p) = 2 AND regexp_full_match(p[1], '[0-9]+') THEN TRY_CAST(p[1] AS INTEGER) END) AS idx,
          list_transform(ps, lambda p: CASE WHEN len(p) = 2 THEN regexp_extract(p[2], '""" + JAVA_NUMBER_RE + r"""', 1) END) AS vtok
       FROM pairs),
good AS (SELECT * FROM iv
         WHERE ltok <> ''
           AND list_bool_and(list_transform(ps, lambda p: len(p) = 2)) IS NOT FALSE
           AND coalesce(list_bool_and(list_transform(idx, lambda i: i IS NOT NULL AND i BETWEEN 1 AND 5)), true)
           AND coalesce(list_bool_and(list_transform(range(2, len(idx) + 1), lambda j: idx[j] > idx[j - 1])), true)
           AND coalesce(list_bool_and(list_transform(vtok, lambda s: s IS NOT NULL AND s <> '')), true))
SELECT line_id, file_name,
       list_transform(range(1, 6), lambda k: coalesce(
           list_last(list_filter(list_transform(range(1, len(idx) + 1),
               lambda j: CASE WHEN idx[j] = k THEN TRY_CAST(regexp_replace(vtok[j], '[dDfF]$', '') AS DOUBLE) END),
               lambda x: x IS NOT NULL)), 0.0)) AS features,
       TRY_CAST(regexp_replace(ltok, '[dDfF]$', '') AS DOUBLE) AS label
FROM good
"""
