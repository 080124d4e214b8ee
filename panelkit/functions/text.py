"""Text columns: number parsing, tokens, descriptors, years, identifiers."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Characters removed before a value is read as a number: comma, dollar, percent, blank.
_NUMBER_NOISE = r"[,$% ]"
_PLAIN_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"
_BRACKETED_NUMBER = r"^\(([+-]?([0-9]+\.?[0-9]*|\.[0-9]+))\)\z"

# Word delimiters of the unit parser: blank and ! $ % & ( ) * + , - . / ; < ^ |
UNIT_WORD_DELIMITERS = " !$%&()*+,-./;<^|"

SUPPRESSION_CODES = ("(D)", "(Z)")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_number(c: ColumnOrName) -> Column:
    """Formatted number text to double.

    Surrounding blanks are removed, then every comma, ``$``, ``%`` and blank.
    Plain decimals (optionally signed) are read as numbers, a number in
    parentheses as its negative; anything else (``(D)``, ``12D``, ``''``,
    ``NaN``) is null.
    """
    cleaned = F.regexp_replace(F.trim(_col(c)), _NUMBER_NOISE, "")
    inner = F.regexp_extract(cleaned, _BRACKETED_NUMBER, 1)
    return (
        F.when(cleaned.rlike(_PLAIN_NUMBER), cleaned.try_cast("double"))
        .when(cleaned.rlike(_BRACKETED_NUMBER), F.lit(0.0) - F.abs(inner.try_cast("double")))
    )


def is_suppressed(c: ColumnOrName, codes=SUPPRESSION_CODES) -> Column:
    """True when the trimmed text is a suppression code; false for null and all else."""
    return F.coalesce(F.trim(_col(c)).isin(*codes), F.lit(False))


def _char_class(delimiters: str) -> str:
    return "[" + "".join("\\" + ch if ch in "\\^-[]" else ch for ch in delimiters) + "]"


def split_tokens(c: ColumnOrName, delimiters: str) -> Column:
    """Split on any of ``delimiters`` and drop zero-length tokens (as an array)."""
    return F.filter(F.split(_col(c), _char_class(delimiters)), lambda t: F.length(t) > 0)


def tokens(c: ColumnOrName, delimiters: str) -> Column:
    """The non-empty tokens: maximal runs of characters that are not delimiters.

    One ``regexp_extract_all`` builds the array, so no lambda function is needed
    and the expression stays inside whole-stage code generation.
    """
    return F.regexp_extract_all(_col(c), F.lit("[^" + _char_class(delimiters)[1:] + "+"), 0)


def nth_token(c: ColumnOrName, n: int, delimiters: str = "-", trim: bool = True) -> Column:
    """The n-th non-empty token (from the end when n < 0); null when absent."""
    if n == 0:
        raise ValueError("token positions count from 1 or from -1")
    token = F.try_element_at(tokens(c, delimiters), F.lit(n))
    return F.trim(token) if trim else token


def unit_of_measure(qualifier: ColumnOrName) -> Column:
    """Unit named by a ``MEASURED IN <unit>`` qualifier, ``''`` when there is none.

    The unit is the qualifier's last word; because ``$`` is itself a word
    delimiter, ``MEASURED IN $`` ends in ``IN``, which stands for ``$``. The
    qualifier is referenced once (a qualifier without ``MEASURED IN`` is first
    reduced to ``''``), so nested descriptor expressions are never duplicated.
    """
    measured = F.regexp_extract(_col(qualifier), r"(?s)^(?=.*MEASURED IN)(.*)$", 1)
    last_word = F.coalesce(nth_token(measured, -1, UNIT_WORD_DELIMITERS, trim=False), F.lit(""))
    return F.coalesce(F.regexp_replace(last_word, "^IN$", "\\$"), F.lit(""))


def parse_data_item(c: ColumnOrName) -> dict[str, Column]:
    """Subject, measure, qualifier and unit of a ``SUBJECT - MEASURE`` descriptor."""
    subject = nth_token(c, 1, "-")
    measure = nth_token(c, -1, "-")
    qualifier = nth_token(measure, -1, ",")
    return {
        "Data_Item1": subject,
        "Data_Item2": measure,
        "Data_Item3": qualifier,
        "DataUnit": unit_of_measure(qualifier),
    }


def recode_units(c: ColumnOrName) -> Column:
    """Display label of a unit: blank or null is ``Missing``, ``$`` is ``Dollar``."""
    u = _col(c)
    return (F.when(u.isNull() | (u == ""), F.lit("Missing"))
            .when(u == "$", F.lit("Dollar"))
            .otherwise(u))


def digits_to_int(c: ColumnOrName) -> Column:
    """Trimmed all-digit text to an integer (leading zeros allowed), else null."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))


def extract_year(c: ColumnOrName) -> Column:
    """Year of ISO date text: the text before the first ``-`` when it is all digits."""
    head = F.substring_index(_col(c), "-", 1)
    return F.when(head.rlike(r"^[0-9]+\z"), head.try_cast("int"))


def normalize_name(name: str) -> str:
    """A legal identifier: every character but ASCII letters, digits and ``_`` becomes ``_``."""
    return re.sub(r"[^A-Za-z0-9_]", "_", name)


def normalize_name_col(c: ColumnOrName) -> Column:
    """Column form of :func:`normalize_name`, one replacement per character."""
    return F.regexp_replace(_col(c), "[^A-Za-z0-9_]", "_")
