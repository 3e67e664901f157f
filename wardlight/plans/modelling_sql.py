"""DuckDB SQL queries for feature encoding and feature drift."""

from wardlight.plans.shared_sql import CLEAN, FEED, NUMERIC_COLUMNS, render_per_column

_CATEGORICAL_INPUTS = ["department", "discharge_disposition", "insurance_type"]

VOCABULARY = f"""
WITH {CLEAN}, features (input, feature_name, records) AS (
    {render_per_column(NUMERIC_COLUMNS[:4], "SELECT '@', '@', count(@) FROM clean")} UNION ALL
    {render_per_column(_CATEGORICAL_INPUTS, "SELECT '@', '@_' || @, count(*) FROM clean WHERE @ IS NOT NULL GROUP BY @")})
SELECT (row_number() OVER (ORDER BY list_position({NUMERIC_COLUMNS[:4] + _CATEGORICAL_INPUTS}, input), feature_name) - 1)::INT
    AS feature_index, feature_name, records
FROM features
"""

FEATURE_VECTORS = f"""
WITH {CLEAN}
SELECT record_id,
    list_concat([{render_per_column(NUMERIC_COLUMNS[:4], "@::DOUBLE", ", ")}],
        {render_per_column(_CATEGORICAL_INPUTS, "list_transform(all_@, lambda v: if(v = @, 1e0, 0e0))", ", ")}) AS features,
    readmission_30d AS label
FROM (SELECT *, {render_per_column(_CATEGORICAL_INPUTS, "(SELECT list_sort(list_distinct(list(@))) FROM clean) AS all_@", ", ")}
      FROM clean)
"""

_INPUTS = NUMERIC_COLUMNS[:4] + _CATEGORICAL_INPUTS

INPUT_DRIFT = rf"""
WITH {CLEAN}, {FEED}, accepted AS (SELECT * FROM feed_rows JOIN gated USING (file_id) WHERE status = 'OK'),
cells (facility_id, feature_name, text) AS (
    {render_per_column(_INPUTS, "SELECT NULL::BIGINT, '@', @::VARCHAR FROM clean")} UNION ALL
    {render_per_column(_INPUTS, "SELECT facility_id, '@', @ FROM accepted")}),
numbered AS (
    SELECT *, feature_name IN {NUMERIC_COLUMNS[:4]} AS is_number,
        if(is_number AND regexp_full_match(text, '[+-]?(\d+\.?\d*|\.\d+)'), try_cast(text AS DOUBLE), NULL) AS number
    FROM cells),
ranked AS (
    SELECT feature_name, number, row_number() OVER (PARTITION BY feature_name ORDER BY number) AS place,
        count(*) OVER (PARTITION BY feature_name) AS n
    FROM numbered WHERE facility_id IS NULL AND number IS NOT NULL),
deciles AS (
    SELECT feature_name, list(number) AS cuts FROM ranked JOIN range(1, 10) tenths(k) ON place = (k * n + 9) // 10
    GROUP BY feature_name),
bins AS (
    SELECT *, n / sum(n) OVER (PARTITION BY facility_id, feature_name) AS share
    FROM (SELECT facility_id, feature_name,
            CASE WHEN NOT is_number THEN coalesce(text, '') WHEN number IS NULL THEN ''
                ELSE coalesce(len(list_filter(cuts, lambda cut: cut < number)), 0)::VARCHAR END AS bin,
            count(*) AS n
          FROM numbered LEFT JOIN deciles USING (feature_name) GROUP BY 1, 2, 3)),
compared AS (
    SELECT facility_id, feature_name, sum(n) AS n, sum(b) = 0 AS is_unseen,
        greatest(sum(c), 0.0001) AS c, greatest(sum(b), 0.0001) AS b
    FROM (SELECT facility_id, feature_name, bin, n, share AS c, 0 AS b FROM bins WHERE facility_id IS NOT NULL
          UNION ALL
          SELECT sender.facility_id, feature_name, bin, 0, 0, share
          FROM bins, (SELECT DISTINCT facility_id FROM accepted) sender WHERE bins.facility_id IS NULL)
    GROUP BY facility_id, feature_name, bin)
SELECT facility_id, feature_name, sum(n)::BIGINT AS records, sum(if(is_unseen, n, 0))::BIGINT AS unseen,
    if((SELECT count(*) FROM clean) > 0, sum((c - b) * ln(c / b)), NULL) AS stability_index
FROM compared GROUP BY facility_id, feature_name
"""
