"""Morning digest that scores the previous day's discharges in each accepted file and summarises them by risk tier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    col,
    inline,
    lit,
    size,
    struct,
    transform,
    when,
)

from wardlight import messages
from wardlight.frames import with_non_inlined_columns
from wardlight.functions.numbers import format_decimal, parse_decimal
from wardlight.functions.risk import ScoreCard, alert_priority, threshold_tier
from wardlight.functions.text import render_template
from wardlight.operators.feed_gate import (
    BLOCKED,
    ERROR,
    OK,
    has_status,
    is_from_yesterday,
)
from wardlight.operators.routing import assign_channel
from wardlight.operators.scoring import with_tiers
from wardlight.presets import MORNING_SCORE
from wardlight.schema import PROBABILITY
from wardlight.sources.feed_text import get_field, map_rows, deduplicate_files

_NUMERIC_FIELDS = ("age", "length_of_stay", "prev_admissions_12m", "num_medications")


def score_previous_day_stays(
    gated_files: DataFrame, scorecard: ScoreCard = MORNING_SCORE
) -> DataFrame:
    """Return one scored row per stay that ended the day before its file's run date, for accepted files only."""
    per_file = deduplicate_files(
        _with_scored_stays(gated_files.where(has_status(OK)), scorecard).select(
            "file_id", "stays"
        )
    )
    return with_tiers(per_file.select("file_id", inline("stays"))).select(
        "file_id",
        "line_no",
        "patient_id",
        _department_or_unknown(col("department")).alias("department"),
        PROBABILITY,
        "risk_tier",
        "alert_priority",
    )


def build_digests(
    gated_files: DataFrame,
    scorecard: ScoreCard = MORNING_SCORE,
    title: str = messages.DIGEST_TITLE,
) -> DataFrame:
    """Build one message per distinct file: a risk digest for the care team, or a notice for data operations."""

    def count_tier(tier: str) -> Column:
        return size("tiers") - size(array_remove("tiers", tier))

    def is_urgent(stay: Column) -> Column:
        return (
            alert_priority(
                threshold_tier(stay[PROBABILITY]), stay["prev_admissions_12m"]
            )
            == "URGENT"
        )

    tiered = _with_scored_stays(gated_files, scorecard).withColumns(
        {
            "tiers": transform(col("stays")[PROBABILITY], threshold_tier),
            "urgent_lines": transform(
                F.filter("stays", is_urgent), _format_urgent_line
            ),
        }
    )
    digest = render_template(
        messages.DIGEST,
        title=lit(title),
        high=count_tier("High"),
        medium=count_tier("Medium"),
        low=count_tier("Low"),
        urgent=size("urgent_lines"),
        urgent_lines=when(
            size("urgent_lines") == 0, messages.NO_URGENT_PATIENTS
        ).otherwise(array_join("urgent_lines", "\n")),
    )
    message = (
        when(has_status(ERROR), messages.EMPTY_FILE)
        .when(has_status(BLOCKED), render_template(messages.DIGEST_BLOCKED))
        .otherwise(digest)
    )
    return deduplicate_files(
        tiered.select(
            "file_id",
            "facility_id",
            "run_date",
            "status",
            assign_channel(),
            message.alias("message"),
        )
    )


def _with_scored_stays(gated_files: DataFrame, scorecard: ScoreCard) -> DataFrame:
    """Add a scored `stays` array to accepted files. Each step is a separate pass so it is evaluated once per row."""
    text_fields = {
        "patient_id",
        "department",
        *(condition.column for condition in scorecard.steps),
    } - set(_NUMERIC_FIELDS)

    def extract_stay(row: Column, index: Column) -> Column:
        fields = [
            get_field(row, name).alias(name)
            for name in (*sorted(text_fields), *_NUMERIC_FIELDS)
        ]
        return when(
            is_from_yesterday(row), struct((index + 1).alias("line_no"), *fields)
        )

    def parse_stay(stay: Column) -> Column:
        passthrough_fields = [
            stay[name].alias(name) for name in ("line_no", *sorted(text_fields))
        ]
        return struct(
            *passthrough_fields,
            *[_parse_number(stay[name]).alias(name) for name in _NUMERIC_FIELDS]
        )

    def score_stay(stay: Column) -> Column:
        return stay.withField(PROBABILITY, scorecard.score(stay.getField))

    stays = transform(
        transform(array_compact(map_rows(extract_stay)), parse_stay), score_stay
    )
    return with_non_inlined_columns(gated_files, stays=when(has_status(OK), stays))


def _parse_number(text: Column) -> Column:
    """Parse a numeric field. Empty text becomes 0; invalid text becomes null and matches no scoring condition."""
    return when(text == "", 0.0).otherwise(parse_decimal(text))


def _department_or_unknown(department: Column) -> Column:
    return when(department == "", "Unknown").otherwise(department)


def _format_urgent_line(stay: Column) -> Column:
    reason = render_template(
        messages.DIGEST_REASON,
        prev_admissions_12m=format_decimal(stay["prev_admissions_12m"]),
        length_of_stay=format_decimal(stay["length_of_stay"]),
    )
    department = _department_or_unknown(stay["department"])
    return render_template(
        messages.URGENT_LINE,
        patient_id=stay["patient_id"],
        department=department,
        sentence=reason,
    )
