"""Quality rules from built-in functions alone: counts of repetition, and divergence from a language's usual text.

A language's reference is a histogram of character classes and one of its commonest words, counted over all its
documents. A document is compared with them by the Jensen-Shannon distance in base 2, which runs from 0 to 1.
Only partial counts are shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from wardlight.frames import with_non_inlined_columns
from wardlight.llm.batches import sanitize_text
from wardlight.operators.ordering import top_n_per_group
from wardlight.operators.skew import lookup_join
from wardlight.workspace import checkpoint_as_table

# Character classes, commonest first. White space is a class before them, and all the rest, the symbols, one after.
CHARACTER_CLASSES = (
    r"[a-z\p{Ll}]",
    r"[\p{Lu}\p{Lt}]",
    r"""[.,;:?'"()\-‐-‟、。]""",
    r"[\p{L}\p{M}]",
    r"\p{N}",
)
BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 8


@dataclass(frozen=True)
class QualityRules:
    """The limits. Distances are judged after allowing for what chance alone gives a text of that length."""

    min_words: int = 20
    max_repeat_percent: int = 30
    max_character_distance: float = 0.22
    max_word_distance: float = 0.3
    common_words: int = 32
    # Below these lengths a histogram says too little to be judged, or to serve as a reference.
    min_characters_judged: int = 100
    min_words_judged: int = 50
    min_reference_words: int = 1000


def judge_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """For each row of `doc_id`, `text` and `lang`: its counts, distances and verdict. No other column is passed on.

    Words are split at ASCII white space, and a null text has none. `n_dup_lines` counts lines with a word that
    equal an earlier line, and `n_repeat_words` the words in 8-word windows that occur more than once.
    `base_failed` marks too few or too many repeated words; `kept` also needs both distances within their limits.
    A distance is null, and doesn't count, if the text is too short or its language is null or has no reference.
    `references` come from `language_references`, by default of `docs` itself.
    """
    return _with_verdict(
        docs.select("doc_id", "lang", "text"), rules, references
    ).select(
        "doc_id",
        *[col(name).cast("bigint") for name in BASE_COUNTS],
        "base_failed",
        "kept",
        "character_distance",
        "word_distance",
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    references: DataFrame | None = None,
) -> DataFrame:
    """The rows that `judge_quality` keeps, unchanged. Unlike a join with its result, this shuffles no text."""
    rows = docs.select("doc_id", "lang", "text", struct("*").alias("row"))
    return _with_verdict(rows, rules, references).where("kept").select("row.*")


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """One stored row per `lang` with enough words: `usual_classes`, `common_words` and `usual_words`.

    The histograms hold counts. The last bin of `usual_words` is that of all other words.
    """
    texts = _with_normalized_whitespace(
        docs.where(col("lang").isNotNull()).select("lang", "text")
    )
    usual_classes = array(
        *[F.sum(col("classes")[place]) for place in range(len(CHARACTER_CLASSES) + 2)]
    )
    totals = (
        _with_character_classes(texts)
        .groupBy("lang")
        .agg(usual_classes.alias("usual_classes"))
    )
    words = texts.select("lang", explode(_split_words(lower("spaced"))).alias("word"))
    counts = checkpoint_as_table(words.groupBy("lang", "word").count())
    sizes = counts.groupBy("lang").agg(F.sum("count").alias("n_words"))
    commonest = top_n_per_group(
        counts, ["lang"], [desc("count"), "word"], rules.common_words
    )
    lists = commonest.groupBy("lang").agg(
        sort_array(collect_list(struct("place", "word", "count"))).alias("top")
    )
    return checkpoint_as_table(
        totals.join(sizes.where(col("n_words") >= rules.min_reference_words), "lang")
        .join(lists, "lang")
        .select(
            "lang",
            "usual_classes",
            col("top.word").alias("common_words"),
            _append_remainder(col("top.count"), col("n_words")).alias("usual_words"),
        )
    )


def jensen_shannon_distance(shares: Column, other_shares: Column) -> Column:
    """The distance between two arrays of shares that each add up to 1."""

    def part(share: Column, other: Column) -> Column:
        return when(share > 0, share * log2(2 * share / (share + other))).otherwise(0.0)

    divergence = (
        _array_sum(
            zip_with(shares, other_shares, lambda p, q: part(p, q) + part(q, p)),
            "double",
        )
        / 2
    )
    return sqrt(F.abs(divergence))


def _with_verdict(
    docs: DataFrame, rules: QualityRules, references: DataFrame | None
) -> DataFrame:
    references = (
        build_language_references(docs, rules) if references is None else references
    )
    rows = lookup_join(docs, references, ["lang"], ["doc_id"])
    rows = _with_distances(
        _with_base_counts(_with_character_classes(_with_normalized_whitespace(rows))),
        rules,
    )

    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    odd_characters = _exceeds_distance_limit(
        "character_distance", rules.max_character_distance, "classes", "n_characters"
    )
    odd_words = _exceeds_distance_limit(
        "word_distance", rules.max_word_distance, "word_counts", "n_words"
    )
    return rows.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | odd_characters | odd_words),
        }
    )


def _with_base_counts(rows: DataFrame) -> DataFrame:
    rows = with_non_inlined_columns(
        rows,
        words=_split_words(col("spaced")),
        lines=F.filter(
            split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
        ),
    )

    def spelt(marked: Column) -> Column:
        start = marked.bitwiseAND(2**32 - 1).cast("int") + 1
        return struct(
            array_join(F.slice("words", start, REPEAT_WINDOW), " ").alias("words"),
            start.alias("start"),
        )

    # Sorting brings equal hashes together, and only their windows are spelt out and compared as text.
    rows = _with_window_hashes(rows)
    marked = transform("hashes", lambda value, place: shiftleft(value, 32) + place)
    may_repeat = size(array_distinct("hashes")) < size("hashes")
    rows = with_non_inlined_columns(rows, hashes=when(may_repeat, sort_array(marked)))
    suspects = _filter_adjacent_duplicates(
        "hashes", lambda value: shiftright(value, 32)
    )
    rows = with_non_inlined_columns(
        rows, windows=sort_array(transform(suspects, spelt))
    )

    def newly_covered(start: Column, place: Column) -> Column:
        return least(start - get("repeats", place - 1), lit(REPEAT_WINDOW))

    rows = with_non_inlined_columns(
        rows,
        repeats=sort_array(
            _filter_adjacent_duplicates("windows", lambda window: window["words"])[
                "start"
            ]
        ),
    )
    return with_non_inlined_columns(
        rows,
        n_words=size("words").cast("bigint"),
        word_chars=col("n_characters") - col("classes")[0],
        n_symbols=length(regexp_replace("rest", r"[^#*$%&|<>]+", "")),
        n_dup_lines=size("lines") - size(array_distinct("lines")),
        n_repeat_words=coalesce(
            _array_sum(transform("repeats", newly_covered)), lit(0)
        ),
    )


def _with_window_hashes(rows: DataFrame) -> DataFrame:
    """Add `hashes`, one for each window of words. Every step joins two runs into one of twice the length."""
    rows = with_non_inlined_columns(
        rows, hashes=transform("words", lambda word: xxhash64(word))
    )
    covered = 1
    while covered < REPEAT_WINDOW:
        step = min(covered, REPEAT_WINDOW - covered)
        halves = [
            F.slice("hashes", start, greatest(size("hashes") - step, lit(0)))
            for start in (1, 1 + step)
        ]
        joined = zip_with(
            *halves,
            lambda first, second: shiftrightunsigned(first, 3 * step).bitwiseXOR(
                second
            ),
        )
        rows = with_non_inlined_columns(rows, hashes=joined)
        covered = covered + step
    return rows


def _filter_adjacent_duplicates(
    ordered: str, key: Callable[[Column], Column]
) -> Column:
    """The members of a sorted array that have the same key as a neighbour."""

    def has_twin(member: Column, place: Column) -> Column:
        return (key(member) == key(get(ordered, place - 1))) | (
            key(member) == key(get(ordered, place + 1))
        )

    return F.filter(ordered, has_twin)


def _with_normalized_whitespace(rows: DataFrame) -> DataFrame:
    """Add `spaced`, the text with all white space as spaces, which can be split without a regular expression."""
    spaced = col("text")
    for other in "\t\n\v\f\r":
        spaced = replace(spaced, lit(other), lit(" "))
    return with_non_inlined_columns(
        with_non_inlined_columns(rows, text=sanitize_text()), spaced=spaced
    )


def _with_character_classes(rows: DataFrame) -> DataFrame:
    """Add the histogram `classes`, and the symbols as `rest`. Classes are stripped in turn, to search less text."""
    rows = rows.withColumns({"rest": col("spaced"), "left_0": length("spaced")})
    strips = [
        replace("rest", lit(" ")),
        *[regexp_replace("rest", kind + "+", "") for kind in CHARACTER_CLASSES],
    ]
    for number, stripped in enumerate(strips, 1):
        rows = with_non_inlined_columns(rows, rest=stripped).withColumn(
            f"left_{number}", length("rest")
        )
    left = [col(f"left_{number}") for number in range(len(strips) + 1)]
    classes = array(
        *[before - after for before, after in zip(left, [*left[1:], 0], strict=True)]
    )
    return with_non_inlined_columns(rows, classes=classes, n_characters=left[0])


def _with_distances(rows: DataFrame, rules: QualityRules) -> DataFrame:
    # Lower-cased words can't hold the \E that would end their quoting.
    any_common = concat(
        lit(r" (\Q"), array_join("common_words", r"\E|\Q"), lit(r"\E)(?![^ ])")
    )
    common = regexp_extract_all(concat(lit(" "), lower("spaced")), any_common, 1)
    rows = with_non_inlined_columns(
        rows, ranks=transform(common, lambda word: array_position("common_words", word))
    )
    by_rank = transform(
        "common_words",
        lambda _, place: size("ranks") - size(array_remove("ranks", place + 1)),
    )
    rows = with_non_inlined_columns(
        rows,
        word_counts=_append_remainder(by_rank, col("n_words")),
        usual_characters=_array_sum(col("usual_classes")),
        usual_n_words=_array_sum(col("usual_words")),
    )

    def shares(counts: str, total: str) -> Column:
        return transform(counts, lambda count: try_divide(count, total))

    characters = jensen_shannon_distance(
        shares("classes", "n_characters"), shares("usual_classes", "usual_characters")
    )
    words = jensen_shannon_distance(
        shares("word_counts", "n_words"), shares("usual_words", "usual_n_words")
    )
    return with_non_inlined_columns(
        rows,
        character_distance=when(
            col("n_characters") >= rules.min_characters_judged, characters
        ),
        word_distance=when(col("n_words") >= rules.min_words_judged, words),
    )


def _exceeds_distance_limit(
    distance: str, limit: float, histogram: str, draws: str
) -> Column:
    """Whether a divergence is above the limit's by more than a sample of the reference itself would be, on average."""
    by_chance = try_divide(size(histogram) - 1, 8 * math.log(2) * col(draws))
    return coalesce(col(distance) ** 2 > limit**2 + by_chance, lit(False))


def _split_words(spaced: Column) -> Column:
    return array_remove(split(spaced, " "), "")


def _array_sum(values: Column, kind: str = "bigint") -> Column:
    return aggregate(values, lit(0).cast(kind), lambda total, value: total + value)


def _append_remainder(counts: Column, total: Column) -> Column:
    return concat(counts, array(total - _array_sum(counts)))
