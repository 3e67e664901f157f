"""DuckDB SQL queries for exact column profiles."""

from itertools import combinations

from wardlight.plans.shared_sql import (
    COLUMN_LIST,
    COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_COLUMNS,
    render_per_column,
)

_FINITE_VALUES = "(SELECT @::DOUBLE AS x FROM discharges WHERE isfinite(@::DOUBLE))"
_DISCHARGES_NAN_AS_NULL = "(SELECT * REPLACE (nullif(total_bill_usd, 'NaN'::DOUBLE) AS total_bill_usd) FROM discharges)"

COLUMN_COUNTS = render_per_column(
    COLUMNS,
    f"""SELECT '@' AS column_name, count(*) AS total_rows, count(*) - count(@) AS null_count,
        100e0 * null_count / nullif(total_rows, 0) AS null_pct, count(DISTINCT @) AS distinct_count,
        count(@) FILTER (WHERE copies = 1) AS single_count
    FROM (SELECT @, count(*) OVER (PARTITION BY @) AS copies FROM {_DISCHARGES_NAN_AS_NULL})""",
)

NUMERIC_STATS = render_per_column(
    NUMERIC_COLUMNS,
    f"""SELECT '@' AS column_name, count(x) AS value_count, min(x) AS min_value, max(x) AS max_value,
        avg(x) AS mean_value, stddev_samp(x) AS std_value, count(*) FILTER (WHERE x = 0) AS zeros,
        count(*) FILTER (WHERE x < 0) AS negatives
    FROM {_FINITE_VALUES}""",
)

QUANTILES = render_per_column(
    NUMERIC_COLUMNS,
    f"""SELECT '@' AS column_name, quantile_cont(x, 0.05) AS p05, quantile_cont(x, 0.25) AS p25,
        quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, quantile_cont(x, 0.95) AS p95, mad(x) AS mad
    FROM {_FINITE_VALUES}""",
)

HISTOGRAMS = f"""
WITH cells AS ({render_per_column(NUMERIC_COLUMNS, f"SELECT '@' AS column_name, x FROM {_FINITE_VALUES}")}),
spans AS (SELECT column_name, min(x) AS lo, max(x) AS hi FROM cells GROUP BY column_name),
bins AS (SELECT *, unnest(range(if(hi > lo, 50, 1)))::INT AS bin_no FROM spans),
placed AS (
    SELECT column_name, x, if(hi > lo, least(floor((x - lo) * 50 / (hi - lo)), 49), 0)::INT AS bin_no
    FROM cells JOIN spans USING (column_name))
SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 50 AS lower_edge,
    lo + (bin_no + 1) * (hi - lo) / 50 AS upper_edge, count(x) AS records
FROM bins LEFT JOIN placed USING (column_name, bin_no) GROUP BY column_name, bin_no, lo, hi
"""

TOP_VALUES = render_per_column(
    TEXT_COLUMNS,
    """SELECT '@' AS column_name, row_number() OVER (ORDER BY count(*) DESC, @)::INT AS place, @ AS field_value,
        count(*) AS records, count(*) / sum(count(*)) OVER () AS share
    FROM discharges WHERE @ IS NOT NULL GROUP BY @ QUALIFY place <= 10""",
)

TEXT_STATS = render_per_column(
    TEXT_COLUMNS,
    r"""SELECT '@' AS column_name, min(length(@))::INT AS min_length, avg(length(@)) AS mean_length,
        max(length(@))::INT AS max_length,
        count(*) FILTER (WHERE trim(@, ' ') = '') AS blank_count,
        count(*) FILTER (WHERE trim(@, ' ') <> '' AND (@ LIKE ' %' OR @ LIKE '% ')) AS padded_count,
        count(*) FILTER (WHERE regexp_matches(@, '[^\x00-\x7F]')) AS non_ascii_count,
        count(DISTINCT @)
            - count(DISTINCT translate(trim(@, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'))
            AS variant_count
    FROM discharges""",
)

CORRELATIONS = " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
        if(min(a) < max(a) AND min(b) < max(b), corr(a, b), NULL) AS pearson,
        if(min(a) < max(a) AND min(b) < max(b), corr(rank_a, rank_b), NULL) AS spearman
    FROM (SELECT a, b, rank() OVER (ORDER BY a) + (count(*) OVER (PARTITION BY a) - 1) / 2 AS rank_a,
            rank() OVER (ORDER BY b) + (count(*) OVER (PARTITION BY b) - 1) / 2 AS rank_b
          FROM (SELECT {a}::DOUBLE AS a, {b}::DOUBLE AS b FROM discharges) WHERE isfinite(a) AND isfinite(b))"""
    for a, b in combinations(NUMERIC_COLUMNS, 2)
)

CATEGORY_ASSOCIATIONS = " UNION ALL ".join(
    f"""(WITH known AS (SELECT {a} AS a, {b} AS b FROM discharges WHERE {a} IS NOT NULL AND {b} IS NOT NULL),
    grid AS (
        SELECT a, b, coalesce(observed, 0) AS observed, total_a * total_b / (SELECT count(*) FROM known) AS expected
        FROM (SELECT a, count(*) AS total_a, unnest((SELECT list(DISTINCT b) FROM known)) AS b FROM known GROUP BY a)
        JOIN (SELECT b, count(*) AS total_b FROM known GROUP BY b) USING (b)
        LEFT JOIN (SELECT a, b, count(*) AS observed FROM known GROUP BY a, b) USING (a, b)),
    summed AS (
        SELECT coalesce(sum(observed), 0)::BIGINT AS n, sum((observed - expected) ** 2 / expected) AS chi,
            least(count(DISTINCT a), count(DISTINCT b)) - 1 AS freedom
        FROM grid)
    SELECT '{a}' AS column_a, '{b}' AS column_b, n AS pair_count, if(freedom > 0, chi, NULL) AS chi_square,
        if(freedom > 0, sqrt(chi / (n * freedom)), NULL) AS cramers_v
    FROM summed)"""
    for a, b in combinations(
        ["department", "discharge_disposition", "insurance_type", "readmission_30d"], 2
    )
)

_BIN_INDEX_EXPR = """if(@ IS NULL, NULL, if(max(@) OVER () > min(@) OVER (),
    least(9, floor((@ - min(@) OVER ()) * 10 / (max(@) OVER () - min(@) OVER ()))), 0))::INT AS @"""

INTERACTIONS = f"""
WITH binned AS (
    SELECT {render_per_column(NUMERIC_COLUMNS, _BIN_INDEX_EXPR, ", ")}
    FROM (SELECT {render_per_column(NUMERIC_COLUMNS, "if(isfinite(@::DOUBLE), @::DOUBLE, NULL) AS @", ", ")} FROM discharges))
""" + " UNION ALL ".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b, {a} AS bin_a, {b} AS bin_b, count(*) AS records
    FROM binned WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b}"""
    for a, b in combinations(NUMERIC_COLUMNS, 2)
)

DUPLICATE_ROWS = f"""
SELECT min(record_id) AS first_record_id, count(*) AS copies, {COLUMN_LIST}
FROM discharges GROUP BY {COLUMN_LIST} HAVING count(*) > 1
"""

MISSING_PATTERNS = f"""
SELECT concat_ws(',', {render_per_column(COLUMNS, "if(@ IS NULL, '@', NULL)", ", ")}) AS pattern,
    count(*) AS records, count(*) / sum(count(*)) OVER () AS share
FROM (SELECT * REPLACE (nullif(nullif(total_bill_usd, -9999), 'NaN'::DOUBLE) AS total_bill_usd) FROM discharges)
GROUP BY 1
"""
