"""Write small summary tables as machine-readable CSV and human-readable HTML reports."""

from collections.abc import Iterable, Mapping
from html import escape

from pyspark.sql import DataFrame

from wardlight.sources.csv_files import write_csv
from wardlight.sources.files import write_text

MAX_ROWS_PER_PAGE_TABLE = 10_000


def write_report(report: DataFrame, path: str, title: str) -> None:
    """Overwrite the CSV directory `path` and the page `path.html`. `report` should be cheap to evaluate twice."""
    write_csv(report, path)
    write_page(f"{path}.html", title, {"Results": report})


def write_page(path: str, title: str, tables: Mapping[str, DataFrame]) -> None:
    """Write summary tables, keyed by heading, to a single HTML file."""
    body = "".join(
        f"<h2>{escape(heading)}</h2>\n{_html_table(table)}\n"
        for heading, table in tables.items()
    )
    page = (
        f'<!DOCTYPE html>\n<html lang="en">\n<meta charset="utf-8">\n<title>{escape(title)}</title>\n'
        "<style>body { font-family: sans-serif } td, th { padding: 2px 12px; text-align: left }</style>\n"
        f"<h1>{escape(title)}</h1>\n{body}</html>\n"
    )
    write_text(next(iter(tables.values())).sparkSession, path, page)


def _html_table(df: DataFrame) -> str:
    """Render an HTML table. Long tables are truncated for readability and captioned; the stored table has all rows."""
    rows = df.take(MAX_ROWS_PER_PAGE_TABLE + 1)
    table_start = "<table>"
    if len(rows) > MAX_ROWS_PER_PAGE_TABLE:
        table_start += f"<caption>The first {MAX_ROWS_PER_PAGE_TABLE} of {df.count()} rows</caption>"
        rows.pop()

    def render_row(tag: str, values: Iterable) -> str:
        cells = ["" if value is None else escape(str(value)) for value in values]
        return "<tr>" + "".join(f"<{tag}>{cell}</{tag}>" for cell in cells) + "</tr>"

    return "\n".join(
        [
            table_start,
            render_row("th", df.columns),
            *[render_row("td", row) for row in rows],
            "</table>",
        ]
    )
