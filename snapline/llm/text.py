"""Column expressions and helpers shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other letter stays as it is.

    All-ASCII texts take the faster ``lower``, which gives the same result there.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def free_name(taken: list[str], wanted: str) -> str:
    """``wanted``, with underscores added until no name in ``taken`` equals it in any case."""
    used = {t.lower() for t in taken}
    while wanted.lower() in used:
        wanted += "_"
    return wanted


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once.

    The optimizer may copy an expression to each place that names it, also into
    functions that run per array element.  A bound value stays a variable.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))
