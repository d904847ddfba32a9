"""Small column expressions, all built from ``pyspark.sql.functions``.

They stay inside Spark's generated code; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..schemas import BOWLER_WICKET_KINDS


def text_or_empty(c: Column) -> Column:
    """Text value, with absent or JSON null giving ''."""
    return F.coalesce(c, F.lit(""))


def int_or_zero(c: Column) -> Column:
    return F.coalesce(c, F.lit(0).cast("bigint"))


def element_or_empty(arr: Column, index: int) -> Column:
    """Element ``index`` of a list, '' when the list is absent, short or the element null."""
    return F.coalesce(F.get(arr, index), F.lit(""))


def name_of(value: Column) -> Column:
    """A player given as a plain name or as an object with a ``name`` key.

    Object values arrive as raw JSON text because the field is declared as
    text; the name is read from inside them.
    """
    trimmed = F.ltrim(value)
    return F.when(trimmed.startswith("{"), F.get_json_object(value, "$.name")).otherwise(value)


def extras_member(extras: Column, key: str) -> Column:
    """Integer member of an ``extras`` object; 0 when extras is not an object or lacks the key."""
    is_object = F.ltrim(extras).startswith("{")
    member = F.get_json_object(extras, f"$.{key}").try_cast("bigint")
    return F.when(is_object, F.coalesce(member, F.lit(0).cast("bigint"))).otherwise(
        F.lit(0).cast("bigint"))


def percent_rounded(part: Column, whole: Column) -> Column:
    """``part * 100 / whole`` rounded to two places, halves away from zero.

    Computed exactly in integer arithmetic on the counts, so a ratio that is
    exactly half a hundredth (23 of 4000 is 0.575) always rounds up, whatever
    the binary value of the quotient.
    """
    part = part.cast("bigint")
    whole = whole.cast("bigint")
    hundredths = F.floor((part * 20000 + whole) / (whole * 2)).cast("bigint")
    hundredths = F.when(whole == 0, F.lit(None)).otherwise(hundredths)
    return hundredths / F.lit(100.0)


def is_legal_ball() -> Column:
    """No wide and no no-ball on the ball."""
    return (F.col("wides") == 0) & (F.col("no_balls") == 0)


def runs_conceded() -> Column:
    """Runs charged to the bowler: off the bat plus wides and no-balls."""
    return F.col("runs_batter") + F.col("wides") + F.col("no_balls")


def is_bowler_wicket() -> Column:
    """A dismissal credited to the bowler."""
    return F.col("wicket") & F.col("wicket_kind").isin(BOWLER_WICKET_KINDS)


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds (NULL counts as false)."""
    return F.count_if(cond)


def economy(runs: Column, legal_balls: Column) -> Column:
    """Runs per six legal balls, NULL without legal balls."""
    return F.when(legal_balls > 0, runs * F.lit(6.0) / legal_balls)
