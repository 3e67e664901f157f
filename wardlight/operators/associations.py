"""Exact pairwise column statistics, computed from counts and ranks without self-joining the records."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_distinct,
    count_if,
    greatest,
    inline,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from wardlight.frames import explode_rows, fill_missing_keys
from wardlight.functions.numbers import finite_or_null
from wardlight.operators.ordering import with_running_totals
from wardlight.operators.profiling import Ranges, bin_number, value_ranges
from wardlight.operators.skew import lookup_join
from wardlight.workspace import checkpoint, checkpoint_as_table

_PAIR_COLUMNS = ["column_a", "column_b"]


def correlations(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson and Spearman correlations for each column pair, using records where both values are finite.

    Ranks and means are derived from value counts, so the records only need a rank lookup and a sum of
    products. The lookup shuffles only for columns with too many distinct values to broadcast. Those columns
    are joined first, while the rows are still narrow.
    """
    ranked = values = records.select(
        "record_id", *[finite_or_null(col(name)).alias(name) for name in columns]
    )
    ranks = checkpoint_as_table(_compute_centred_ranks(values, columns))
    summary = {
        row.column_name: row for row in _summarise_ranks(ranks, columns).collect()
    }
    for name in sorted(summary, key=lambda name: -summary[name].distinct_values):
        column_ranks = ranks.where(col("column_name") == name).select(
            col("value").alias(name),
            *[col(f"rank_{other}").alias(f"{name}_rank_{other}") for other in columns],
        )
        ranked = lookup_join(ranked, column_ranks, [name], ["record_id"], probe=values)

    def build_pair_stats(a: str, b: str) -> Column:
        both_present = col(a).isNotNull() & col(b).isNotNull()
        pearson = spearman = lit(None).cast("double")
        # Detect constant columns by their centred ranks, which are exactly 0. Floating-point variance may not be.
        if (
            a in summary
            and b in summary
            and (rank_norm := summary[a][b].rank_norm * summary[b][a].rank_norm)
        ):
            x = when(both_present, col(a) - summary[a][b].mean)
            y = when(both_present, col(b) - summary[b][a].mean)
            pearson = try_divide(F.sum(x * y), sqrt(F.sum(x * x)) * sqrt(F.sum(y * y)))
            spearman = F.sum(col(f"{a}_rank_{b}") * col(f"{b}_rank_{a}")) / rank_norm
        return struct(
            lit(a).alias("column_a"),
            lit(b).alias("column_b"),
            count_if(both_present).alias("pair_count"),
            pearson.alias("pearson"),
            spearman.alias("spearman"),
        )

    pairs = array(*[build_pair_stats(a, b) for a, b in combinations(columns, 2)])
    return ranked.agg(pairs.alias("pairs")).select(inline("pairs"))


def category_associations(
    df: DataFrame, columns: Sequence[str], weight: Column | int = 1
) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for each pair of categorical columns.

    Chi-square equals n * (sum of cell^2 / (row total * column total) - 1), so empty cells of the contingency
    table can be omitted. Each input row counts as `weight` records.
    """
    pairs = list(combinations(columns, 2))
    pair_values = [
        {"pair": pair_index, "a": col(a).cast("string"), "b": col(b).cast("string")}
        for pair_index, (a, b) in enumerate(pairs)
    ]
    cells = checkpoint(
        df.groupBy(*columns)
        .agg(F.sum(lit(weight)).alias("count"))
        .select(explode_rows(pair_values), "count")
        .dropna()
        .groupBy("pair", "a", "b")
        .agg(F.sum("count").alias("cell"))
    )
    contingency_table = cells
    for side, other in ("ab", "ba"):
        marginals = cells.groupBy("pair", side).agg(
            F.sum("cell").alias(f"total_{side}")
        )
        contingency_table = lookup_join(
            contingency_table, marginals, ["pair", side], [other], "inner", probe=cells
        )

    cell, record_count = col("cell"), F.sum("cell")
    min_dof = least(count_distinct("a"), count_distinct("b")) - 1
    phi_squared = greatest(
        F.sum(cell / col("total_a") * cell / col("total_b")) - 1, lit(0.0)
    )
    report = contingency_table.groupBy("pair").agg(
        record_count.alias("pair_count"),
        when(min_dof > 0, record_count * phi_squared).alias("chi_square"),
        sqrt(try_divide(phi_squared, min_dof)).alias("cramers_v"),
    )
    return _fill_missing_pairs(report, pairs)


def interactions(df: DataFrame, columns: Sequence[str], bins: int = 10) -> DataFrame:
    """Compute an equal-width 2D histogram for each pair of numeric columns, omitting empty cells."""
    return aggregate_grid_cells(
        df.groupBy(*assign_grid_bins(columns, value_ranges(df, columns), bins)).count(),
        columns,
    )


def assign_grid_bins(
    columns: Sequence[str], ranges: Ranges, bins: int = 10
) -> list[Column]:
    """Return a `<column>_bin` expression per column that assigns its bin in the `interactions` grid."""
    return [
        bin_number(name, *ranges.get(name, (0.0, 0.0)), bins).alias(f"{name}_bin")
        for name in columns
    ]


def aggregate_grid_cells(bin_counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Build the `interactions` result from a `count` grouped by the `assign_grid_bins` columns."""
    grid = [
        {
            "column_a": a,
            "column_b": b,
            "bin_a": col(f"{a}_bin"),
            "bin_b": col(f"{b}_bin"),
        }
        for a, b in combinations(columns, 2)
    ]
    return (
        bin_counts.select(explode_rows(grid), "count")
        .dropna()
        .groupBy(*_PAIR_COLUMNS, "bin_a", "bin_b")
        .agg(F.sum("count").alias("records"))
    )


def _compute_centred_ranks(values: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute `count_<other>` and `rank_<other>` per column and value, over records where `<other>` is not null.

    The centred rank is the average rank of the tied records minus the overall mean rank.
    """
    count_columns = [f"count_{name}" for name in columns]
    value_counts = (
        values.withColumns({f"count_{name}": col(name).isNotNull() for name in columns})
        .unpivot(count_columns, list(columns), "column_name", "value")
        .where(col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(*[count_if(name).alias(name) for name in count_columns])
    )

    def centred_rank(count_column: str) -> Column:
        return (
            col(f"running_{count_column}")
            - (col(count_column) + col(f"total_{count_column}")) / 2
        )

    return with_running_totals(
        checkpoint_as_table(value_counts), ["column_name"], "value", count_columns
    ).select(
        *value_counts.columns,
        *[centred_rank(f"count_{name}").alias(f"rank_{name}") for name in columns],
    )


def _summarise_ranks(ranks: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with `distinct_values` and a (`mean`, `rank_norm`) struct per paired column."""

    def summarise_pair(other: str) -> Column:
        count = col(f"count_{other}")
        rank = col(f"rank_{other}")
        mean = try_divide(F.sum(count * col("value")), F.sum(count))
        return struct(
            mean.alias("mean"), sqrt(F.sum(count * rank * rank)).alias("rank_norm")
        ).alias(other)

    return ranks.groupBy("column_name").agg(
        F.count("*").alias("distinct_values"), *map(summarise_pair, columns)
    )


def _fill_missing_pairs(
    report: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Replace pair indexes with column names and add rows for pairs that have no records."""
    names = {
        key: lit([pair[side] for pair in pairs])[col("pair")]
        for side, key in enumerate(_PAIR_COLUMNS)
    }
    keys = [dict(zip(_PAIR_COLUMNS, pair, strict=True)) for pair in pairs]
    return fill_missing_keys(
        report.withColumns(names).drop("pair"), keys, ["pair_count"]
    )
