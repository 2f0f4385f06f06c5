"""String helpers: CSV payload lines and cells, header names, category labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A comma that is followed by an even number of double quotes lies outside
# any quoted cell.
_COMMA_OUTSIDE_QUOTES = r',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nonblank_lines(body: Column | str) -> Column:
    """Lines of a payload: split at LF, a final CR dropped, blank lines removed.

    Null for a null body.  A line that holds only white space counts as blank.
    """
    lines = F.transform(F.split(_col(body), "\n"), lambda ln: F.regexp_replace(ln, "\r$", ""))
    return F.filter(lines, lambda ln: ln.rlike(r"\S"))


def csv_cells(line: Column | str) -> Column:
    """Cells of one CSV line: commas outside double quotes split; a quoted cell
    loses its quotes and ``""`` inside it becomes ``"``.  Cells are not trimmed."""
    text = _col(line)
    quoted = F.split(text, _COMMA_OUTSIDE_QUOTES, -1)
    # Most lines hold no quote at all: a plain split is several times cheaper
    # than the look-ahead and gives the same cells.
    raw = F.when(F.instr(text, '"') > 0, quoted).otherwise(F.split(text, ",", -1))
    return F.transform(
        raw,
        lambda cell: F.when(
            cell.rlike(r'^".*"$') & (F.length(cell) >= 2),
            F.regexp_replace(F.substring(cell, F.lit(2), F.length(cell) - 2), '""', '"'),
        ).otherwise(cell),
    )


def header_name(cell: Column | str) -> Column:
    """Normalised column name: trimmed, lower-cased, each space made ``_``."""
    return F.regexp_replace(F.lower(F.trim(_col(cell))), " ", "_")


def is_total(category: Column | str) -> Column:
    """True when the lower-cased, untrimmed category is ``total``; null is not a total."""
    return F.coalesce(F.lower(_col(category)) == F.lit("total"), F.lit(False))


def category_label(category: Column | str) -> Column:
    """Display label: ``_`` made a space, then title case.

    A letter at the start or after a non-letter is upper-cased and every other
    letter lower-cased, so ``agency_debt`` is ``Agency Debt`` and ``1-urgent``
    is ``1-Urgent``.  White space is kept.
    """
    spaced = F.regexp_replace(_col(category), "_", " ")
    chars = F.split(spaced, "")
    titled = F.transform(
        chars,
        lambda ch, i: F.when(
            (i == 0) | ~F.coalesce(F.get(chars, i - 1).rlike(r"^\p{L}$"), F.lit(False)),
            F.upper(ch),
        ).otherwise(F.lower(ch)),
    )
    return F.when(spaced.isNotNull(), F.array_join(titled, ""))


def python_title(name: str) -> str:
    """Plan-time twin of :func:`category_label` for names known when the plan is built."""
    out = []
    prev_letter = False
    for ch in name.replace("_", " "):
        out.append(ch.lower() if prev_letter else ch.upper())
        prev_letter = ch.isalpha()
    return "".join(out)
