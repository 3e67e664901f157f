"""String trimming and templating expressions."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, col, concat, lit, substring_index

# ASCII control characters from tab through carriage return, and Unicode category Z (separators).
_ASCII_BREAKS = "\t\n\v\f\r"
_SEPARATORS = (
    " \u00a0\u1680"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\u2028\u2029\u202f\u205f\u3000"
)
_PADDING = _ASCII_BREAKS + _SEPARATORS + "\ufeff"

UNKNOWN = "UNKNOWN"


def strip_padding(text: Column) -> Column:
    """Strip the surrounding whitespace and byte order marks that editors and spreadsheets add to feed text."""
    return btrim(text, lit(_PADDING))


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return btrim(text, lit(_ASCII_BREAKS + _SEPARATORS + "\u0085"))


def first_sentence(text: Column) -> Column:
    """Return the text before the first '. ', or the whole string if there is none."""
    return substring_index(text, ". ", 1)


def render_template(template: str, **values: Column) -> Column:
    """Render a `{name}` template from `values`, falling back to the column of that name. Nulls render as UNKNOWN."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if name is not None:
            value = values[name] if name in values else col(name)
            parts.append(coalesce(value.cast("string"), lit(UNKNOWN)))
    return concat(*parts)
