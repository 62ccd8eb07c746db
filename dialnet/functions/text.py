"""Text line formats of the job outputs and the score ratio."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def score_line(phone: Column | str, score: Column | str) -> Column:
    """'(phone,score)' with the score in Java's shortest double form.

    Casting a double to string yields '0.5', '1.0' or '4.0E-4'.
    """
    p = F.col(phone) if isinstance(phone, str) else phone
    s = F.col(score) if isinstance(score, str) else score
    return F.concat(F.lit("("), p, F.lit(","), s.cast("string"), F.lit(")"))


def triangle_line(vid: Column | str, a: Column | str, b: Column | str) -> Column:
    """'id<TAB>a<TAB>b' in base 10."""
    cols = [F.col(c) if isinstance(c, str) else c for c in (vid, a, b)]
    return F.concat_ws("\t", *[c.cast("string") for c in cols])


def overlap_ratio(shared: Column | str, degree: Column | str, truncate: bool = False) -> Column:
    """shared / degree as a double; the integer quotient when ``truncate``."""
    s = F.col(shared) if isinstance(shared, str) else shared
    d = F.col(degree) if isinstance(degree, str) else degree
    if truncate:
        return F.floor(F.try_divide(s, d)).cast("double")
    return F.try_divide(s.cast("double"), d.cast("double"))
