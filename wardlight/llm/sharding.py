"""Shards of nearly equal bytes by histogram sort (Kale and Krishnan, 1993), from built-in functions alone.

Documents are ordered by a hash of their text and then by id, which shuffles the corpus and puts equal texts side
by side. Splitters in that order aren't sampled: each round counts the exact bytes below a set of probes, and the
next probes only the gaps that still miss a target. The texts themselves are exchanged once.
"""

import json
import math
import os
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    floor,
    from_json,
    get,
    lit,
    lpad,
    octet_length,
    row_number,
    substring,
    when,
    xxhash64,
)

from wardlight.frames import with_non_inlined_columns
from wardlight.sources.tables import write_table
from wardlight.workspace import checkpoint_as_table, get_shuffle_partitions

ROW_OVERHEAD_BYTES = 8

# A key has this many hex digits of the text's hash, and then as many of the id.
_HASH_DIGITS = 16


class HistogramBin(NamedTuple):
    """The documents between two adjacent probes, which are those whose keys start with `prefix`."""

    prefix: str
    first_key: str
    last_key: str
    rows: int
    size: int
    largest: int


def assign_shards(docs: DataFrame, shards: int, tolerance: float = 0.002) -> DataFrame:
    """Add `size`, `shard` and `slot`, which counts a shard's rows from 0 without gaps.

    `size` is the text's UTF-8 bytes, none for null, plus 8. Each boundary misses its ideal place by at most
    `tolerance` of a shard, or else by at most the largest document. Equal texts share a shard unless that would
    break this bound. Repeated rows get adjacent slots, and with few rows some shards stay empty.

    A shard is cut into as many parts as the session's shuffle partitions call for, and a task sorts one part.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard.")
    parts = math.ceil(get_shuffle_partitions(docs.sparkSession) / shards)
    size = coalesce(octet_length("text"), lit(0)).cast("bigint") + ROW_OVERHEAD_BYTES
    keyed = with_non_inlined_columns(docs, _key=_sort_key())
    cells = _build_adaptive_histogram(
        checkpoint_as_table(keyed.select("_key", size.alias("size"))),
        shards,
        parts,
        tolerance,
    )

    below = [0, *accumulate(cell.size for cell in cells)]
    cuts = [
        _find_nearest_index(below, below[-1] * part / (shards * parts))
        for part in range(shards * parts)
    ]
    rows_below = [0, *accumulate(cell.rows for cell in cells)]
    first_slots = [
        rows_below[cut] - rows_below[cuts[part - part % parts]]
        for part, cut in enumerate(cuts)
    ]
    # "g" is above every key, which leaves a part empty.
    splitters = [cells[cut].prefix if cut < len(cells) else "g" for cut in cuts[1:]]

    # Keys hardly compress and follow from the row, as sizes do, so both are worked out again after the exchange.
    placed = with_non_inlined_columns(
        keyed, _part=_count_at_most(splitters, col("_key"))
    ).drop("_key")
    place = row_number().over(Window.partitionBy("_part").orderBy(_sort_key())) - 1
    return (
        placed.repartitionById(shards * parts, "_part")
        .withColumn("size", size)
        .withColumn("shard", floor(col("_part") / parts).cast("int"))
        .withColumn("slot", _array_literal(first_slots, "bigint")[col("_part")] + place)
        .drop("_part")
    )


def write_shards(
    docs: DataFrame, folder: str, shards: int, tolerance: float = 0.002
) -> DataFrame:
    """Store the result of `assign_shards` as Parquet, in a folder per shard with files in slot order, and return it."""
    return write_table(
        assign_shards(docs, shards, tolerance).sortWithinPartitions("shard", "slot"),
        folder,
        "shard",
    )


def _build_adaptive_histogram(
    keys: DataFrame, shards: int, parts: int, tolerance: float
) -> list[HistogramBin]:
    """Ordered cells with a border close enough to every target. A round collects at most 256 cells per target."""
    digits = math.ceil(math.log(shards * parts, 16)) + 1
    cells = _count_by_prefix(keys, digits)
    while coarse := _find_bins_to_split(cells, shards, parts, tolerance):
        # Digits that all keys of a cell share tell nothing, so the probes go behind them.
        shared = min(
            len(os.path.commonprefix([cell.first_key, cell.last_key]))
            for cell in coarse
        )
        edges = [
            edge for cell in sorted(coarse) for edge in (cell.prefix, cell.prefix + "g")
        ]
        inside = keys.where(_count_at_most(edges, col("_key")) % 2 == 1)
        cells = sorted([*set(cells) - coarse, *_count_by_prefix(inside, shared + 2)])
    return cells


def _count_by_prefix(keys: DataFrame, digits: int) -> list[HistogramBin]:
    counted = keys.groupBy(substring("_key", 1, digits)).agg(
        F.min("_key"), F.max("_key"), F.count("*"), F.sum("size"), F.max("size")
    )
    return sorted(map(HistogramBin._make, counted.collect()))


def _find_bins_to_split(
    cells: list[HistogramBin], shards: int, parts: int, tolerance: float
) -> set[HistogramBin]:
    """The cells that hold a target far from both their borders, and can be split."""
    if not cells:
        return set()
    below = [0, *accumulate(cell.size for cell in cells)]
    largest = max(cell.largest for cell in cells)
    coarse = set()
    for part in range(1, shards * parts):
        target = below[-1] * part / (shards * parts)
        cell = cells[bisect_right(below, target) - 1]
        # Borders inside a shard only balance tasks, so a quarter of a part is close enough for them.
        allowed = below[-1] / shards * (0.25 / parts if part % parts else tolerance)
        if cell.first_key[:_HASH_DIGITS] == cell.last_key[:_HASH_DIGITS]:
            allowed = max(allowed, largest)
        if (
            abs(below[_find_nearest_index(below, target)] - target) > allowed
            and cell.first_key != cell.last_key
        ):
            coarse.add(cell)
    return coarse


def _find_nearest_index(values: Sequence[int], target: float) -> int:
    above = min(bisect_right(values, target), len(values) - 1)
    return (
        above - 1
        if above and target - values[above - 1] <= values[above] - target
        else above
    )


def _sort_key() -> Column:
    halves = xxhash64(coalesce("text", lit(""))), coalesce(
        col("doc_id").cast("bigint"), lit(0)
    )
    return concat(*[lpad(F.hex(half), _HASH_DIGITS, "0") for half in halves])


def _count_at_most(ordered: Sequence[str], key: Column) -> Column:
    """How many of the ordered texts are at most `key`, by binary search."""
    values = _array_literal(ordered, "string")
    steps = [2**power for power in range(len(ordered).bit_length())]
    return aggregate(
        _array_literal(steps[::-1], "int"),
        lit(0),
        lambda count, step: when(
            get(values, count + step - 1) <= key, count + step
        ).otherwise(count),
    )


def _array_literal(values: Sequence, kind: str) -> Column:
    """As JSON, an array is a single literal however long it is."""
    return from_json(lit(json.dumps(values)), f"array<{kind}>")
