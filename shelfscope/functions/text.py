"""String expressions: white-space stripping, title case, missing tokens and answer splitting.

Spark's ``trim`` leaves tabs and ``initcap`` lower-cases after a digit or hyphen (``7up``,
``Coca-cola``), so both are rebuilt here from regular expressions that treat any Unicode
white space and any non-letter the way survey exports need.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfscope.functions.constants import MISSING_TOKENS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space, tabs and line breaks included."""
    return F.regexp_replace(_col(c), r"(?U)^\s+|\s+$", "")


def title_case(c: Column | str) -> Column:
    """Upper-case the first letter of every maximal run of letters and lower-case the rest.

    Any non-letter ends a run, so ``7up`` gives ``7Up`` and ``coca-cola`` gives ``Coca-Cola``.
    Null stays null.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    cased = F.transform(runs, lambda r: F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))))
    return F.when(_col(c).isNotNull(), F.array_join(cased, ""))


def is_missing(c: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """True when the value is null or exactly one of the missing-value tokens (untrimmed)."""
    return _col(c).isNull() | _col(c).isin(list(tokens))


def missing_to_null(c: Column | str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """The value itself, or null when it is a missing-value token."""
    return F.when(~is_missing(c, tokens), _col(c))


def normalize_name(c: Column | str) -> Column:
    """Normalise a raw header name into a column name.

    In order: strip; every ``-`` and space becomes ``_``; ``refridgerator`` becomes
    ``refrigerator``; trailing ``_`` are removed; the first character of each piece between
    ``_`` and ``/`` is upper-cased, nothing else changes case.
    """
    s = strip_ws(c)
    s = F.regexp_replace(s, r"[- ]", "_")
    s = F.replace(s, F.lit("refridgerator"), F.lit("refrigerator"))
    s = F.regexp_replace(s, r"_+$", "")
    pieces = F.split(s, r"(?<=[_/])", -1)
    raised = F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30)))
    return F.when(_col(c).isNotNull(), F.array_join(raised, ""))


def protect_and_split(
    c: Column | str,
    phrases: Sequence[str],
    *,
    title: bool = False,
    spelling_fixes: Sequence[tuple[str, str]] = (),
) -> Column:
    """Turn a space-separated multi-answer text into a ``", "``-separated list.

    Strips the text, applies the spelling fixes, joins the words of each protected phrase with
    ``_`` (exact, case-sensitive), optionally title-cases, splits at runs of white space, turns
    ``_`` back into spaces and joins the pieces with ``", "``. Order and repeats are kept.
    """
    s = strip_ws(c)
    for wrong, right in spelling_fixes:
        s = F.replace(s, F.lit(wrong), F.lit(right))
    for phrase in phrases:
        s = F.replace(s, F.lit(phrase), F.lit(phrase.replace(" ", "_")))
    if title:
        s = title_case(s)
    s = F.regexp_replace(s, r"(?U)\s+", ", ")
    return F.replace(s, F.lit("_"), F.lit(" "))
