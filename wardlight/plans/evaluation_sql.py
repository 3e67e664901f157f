"""DuckDB SQL reference queries for the rule score evaluations."""

from wardlight.plans.shared_sql import CLEAN, NUMERIC_COLUMNS, SCORED, render_per_column

_LABELLED_CTE = f"""{SCORED}, labelled AS (
    SELECT record_id, facility_id, department, readmission_probability AS score, readmission_30d AS label
    FROM scored WHERE readmission_30d IN (0, 1)),
ranked AS (SELECT * FROM labelled WHERE score IS NOT NULL)"""

# ROC-AUC via the rank-sum (Mann-Whitney U) formula. Requires `label` and `mean_rank` columns.
_AUC = """count(*) FILTER (WHERE label = 1) AS positives, count(*) FILTER (WHERE label = 0) AS negatives,
    (sum(mean_rank * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS roc_auc"""

METRICS_AT_CUTOFFS = f"""
WITH {_LABELLED_CTE}, counted AS ({
    render_per_column(
        ["0.40e0", "0.50e0", "0.65e0"],
        '''SELECT @ AS cutoff,
            count(*) FILTER (WHERE score >= @ AND label = 1) AS tp,
            count(*) FILTER (WHERE score >= @ AND label = 0) AS fp,
            count(*) FILTER (WHERE label = 1) - tp AS fn,
            count(*) FILTER (WHERE label = 0) - fp AS tn
        FROM labelled''',
    )
})
SELECT *, coalesce((tp + tn) / nullif(tp + fp + fn + tn, 0), 0) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
FROM counted
"""

CUTOFF_CURVES = f"""
WITH {_LABELLED_CTE}, counted AS (
    SELECT cutoff,
        (SELECT count(*) FROM ranked WHERE score >= cutoff AND label = 1) AS tp,
        (SELECT count(*) FROM ranked WHERE score >= cutoff AND label = 0) AS fp
    FROM (SELECT DISTINCT score AS cutoff FROM ranked))
SELECT *, tp / (tp + fp) AS precision, coalesce(tp / nullif(max(tp) OVER (), 0), 0) AS recall,
    coalesce(fp / nullif(max(fp) OVER (), 0), 0) AS false_positive_rate
FROM counted
"""

AUC_BY_FACILITY = f"""
WITH {_LABELLED_CTE}
SELECT facility_id, {_AUC}
FROM (SELECT *, rank() OVER (PARTITION BY facility_id ORDER BY score)
        + (count(*) OVER (PARTITION BY facility_id, score) - 1) / 2 AS mean_rank FROM ranked)
GROUP BY facility_id
"""

AUC_BY_COLUMN = f"WITH {CLEAN} " + render_per_column(
    NUMERIC_COLUMNS[:-1],
    f"""SELECT '@' AS column_name, {_AUC}
    FROM (SELECT readmission_30d AS label,
            rank() OVER (ORDER BY @) + (count(*) OVER (PARTITION BY @) - 1) / 2 AS mean_rank
          FROM clean WHERE readmission_30d IN (0, 1) AND NOT isnan(@::DOUBLE))""",
)

RECALL_TARGET_CUTOFFS = f"""
WITH {_LABELLED_CTE}
SELECT facility_id, score AS cutoff, flagged, caught::BIGINT AS caught, caught / positives AS recall
FROM (SELECT *, count(*) OVER down AS flagged, sum(label) OVER down AS caught,
        sum(label) OVER (PARTITION BY facility_id) AS positives
      FROM ranked WINDOW down AS (PARTITION BY facility_id ORDER BY score DESC))
WHERE positives > 0 AND 5 * caught >= 4 * positives
QUALIFY row_number() OVER (PARTITION BY facility_id ORDER BY score DESC) = 1
"""

SCORE_DECILES = f"""
WITH {_LABELLED_CTE}, deciles AS (
    SELECT facility_id, decile::INT AS decile, count(*) AS records, sum(label)::BIGINT AS readmitted
    FROM (SELECT *, 10 * (row_number() OVER (PARTITION BY facility_id ORDER BY score DESC NULLS LAST, record_id) - 1)
            // count(*) OVER (PARTITION BY facility_id) + 1 AS decile FROM labelled)
    GROUP BY 1, 2)
SELECT *, coalesce(sum(readmitted) OVER (PARTITION BY facility_id ORDER BY decile)
    / nullif(sum(readmitted) OVER (PARTITION BY facility_id), 0), 0) AS cumulative_recall
FROM deciles
"""

# Isotonic regression via the max-min formula: for each interval start at or below a score, take the minimum
# mean over the intervals that end at or above that score. The fitted value is the maximum of those minima.
CALIBRATED_SCORES = f"""
WITH {_LABELLED_CTE},
levels AS (SELECT department, score, count(*) AS records, sum(label) AS hits FROM ranked GROUP BY 1, 2),
spans AS (
    SELECT a.department, a.score AS low, b.score AS high, sum(b.hits) OVER up / sum(b.records) OVER up AS rate
    FROM levels a JOIN levels b ON a.department = b.department AND a.score <= b.score
    WINDOW up AS (PARTITION BY a.department, a.score ORDER BY b.score))
SELECT department, score, records, hits / records AS observed_rate, max(lowest) AS calibrated_rate
FROM (SELECT levels.*, low, min(rate) AS lowest
      FROM levels JOIN spans ON levels.department = spans.department AND score BETWEEN low AND high GROUP BY ALL)
GROUP BY department, score, records, hits
"""
