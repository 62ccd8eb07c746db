"""Phone-number identities.

Three notions of identity are in use and each pipeline keeps its own:

* the raw string, compared exactly (overlap jobs);
* the *digit id*: every ASCII digit of the string, read as one number
  (registry and blacklist side of the user graph);
* the *numeric id*: the string read as a signed 64-bit integer, which only
  succeeds for clean numbers (call side of the user graph);
* the *normal phone*: a cleaned digit string with the +86 country code
  removed, used to fold the many spellings of one number together.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters U+0000 to U+0020 (control characters and the space).
_EDGE_CHARS = "".join(map(chr, range(0x21)))


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def trim_phone(col: Column | str) -> Column:
    """Strip every leading and trailing character in U+0000..U+0020.

    Spark's ``trim`` only removes spaces, so tabs and carriage returns
    would survive it.
    """
    return F.btrim(_c(col), F.lit(_EDGE_CHARS))


def digit_id(col: Column | str) -> Column:
    """ASCII digits of the text concatenated and read as a long.

    Null when there is no digit or the number does not fit in 64 bits.
    Leading zeros vanish and a country code stays part of the number.
    """
    digits = F.regexp_replace(_c(col), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("long"))


def numeric_id(col: Column | str) -> Column:
    """The text read as a signed 64-bit integer, else null.

    Only an optional sign followed by ASCII digits qualifies; blanks,
    dashes and brackets make the value non-numeric (a bare cast would
    trim blanks, hence the pattern test first).
    """
    c = _c(col)
    return F.when(c.rlike(r"\A[+-]?[0-9]+\z"), c.try_cast("long"))


def numeric_id_reason(caller: Column | str, callee: Column | str) -> Column:
    """'bad_caller', 'bad_callee' or null for a call row's endpoints."""
    return (F.when(numeric_id(caller).isNull(), F.lit("bad_caller"))
            .when(numeric_id(callee).isNull(), F.lit("bad_callee")))


def normal_phone(col: Column | str) -> Column:
    """Fold spellings of one number to a canonical digit string.

    Edge control characters and blanks are stripped, inner blanks, dashes
    and brackets removed, then one leading '+'.  A 13-digit value starting
    with the country code 86 loses it.  The result is null unless only
    ASCII digits remain.

    Most numbers are already written so; one test spares them the cleaning, which
    takes several times as long.
    """
    plain = F.translate(trim_phone(col), " \t-()", "")
    cleaned = F.nullif(F.regexp_extract(plain, r"\A\+?(?:86(?=[0-9]{11}\z))?([0-9]+)\z", 1), F.lit(""))
    return F.when(_c(col).rlike(r"\A(?!86[0-9]{11}\z)[0-9]+\z"), _c(col)).otherwise(cleaned)


def ordered_pair(x: Column | str, y: Column | str) -> tuple[Column, Column]:
    """The two values in ascending order (numeric for longs)."""
    return F.least(_c(x), _c(y)), F.greatest(_c(x), _c(y))
