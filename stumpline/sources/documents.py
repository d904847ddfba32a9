"""Archive members to parsed match documents, with a reason for every rejected one.

A member is loadable when its path ends in ``.json`` (case-sensitive, any
folder) and its body is one well-formed JSON object whose fields read under
the declared document schema. Parsing runs in the JVM (``from_json``) with a
corrupt-record column, so truncated JSON and wrongly typed fields are caught
without a Python pass over the bodies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import CORRUPT_COLUMN, DOCUMENT_SCHEMA
from ..session import work_table

MEMBER_KEY = ["archive", "member_pos"]


def json_member(member: Column) -> Column:
    return member.endswith(".json")


def distinct_members(members: DataFrame) -> DataFrame:
    """One row per (archive, member_pos); rows sharing that key are copies of one member.

    Only the keys are shuffled to find the repeated ones, and only rows with a
    repeated key are compared with each other.
    """
    repeated = work_table(members.groupBy(*MEMBER_KEY).agg(F.count(F.lit(1)).alias("_copies"))
                          .where(F.col("_copies") > 1).select(*MEMBER_KEY), "repeated")
    copies = members.join(repeated, MEMBER_KEY, "left_semi").dropDuplicates(MEMBER_KEY)
    return members.join(repeated, MEMBER_KEY, "left_anti").unionByName(copies)


# The body is parsed as the only element of a list, followed by a field of our
# own: text after the object, a second object or an open bracket breaks that.
_WRAPPED = f"x ARRAY<STRUCT<{DOCUMENT_SCHEMA}>>, done BOOLEAN, {CORRUPT_COLUMN} STRING"
_STRICT = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_COLUMN,
           "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# The kinds of extras that are counted; other members of the object are ignored.
_EXTRAS = f"wides BIGINT, noballs BIGINT, byes BIGINT, legbyes BIGINT, {CORRUPT_COLUMN} STRING"


def _has_wrong_extras(doc: Column) -> Column:
    """Whether a counted kind of any ball's extras is something other than a whole number."""
    wrong = lambda ball: (F.ltrim(ball["extras"]).startswith("{")
                          & F.from_json(ball["extras"], _EXTRAS, _STRICT)[CORRUPT_COLUMN].isNotNull())
    found = F.exists(doc["innings"], lambda i: F.coalesce(F.exists(i["overs"], lambda o: F.coalesce(
        F.exists(o["deliveries"], lambda b: F.coalesce(wrong(b), F.lit(False))), F.lit(False))),
        F.lit(False)))
    return F.coalesce(found, F.lit(False))


def spread(members: DataFrame) -> DataFrame:
    """Members of a few files over all cores, as one file is read in one task."""
    cores = members.sparkSession.sparkContext.defaultParallelism
    return members.repartition(cores) if len(members.inputFiles()) < cores else members


def parse_members(members: DataFrame) -> DataFrame:
    """Parse every member body and mark it loadable or give the reason it is not.

    Returns the member columns plus ``doc`` (the parsed document, NULL when
    not loadable), ``loadable`` and ``reason`` ('not_json', 'malformed' or
    NULL).
    """
    is_json = F.coalesce(json_member(F.col("member")), F.lit(False))
    wrapped = F.concat(F.lit('{"x":['), F.col("body"), F.lit('],"done":true}'))
    # Bodies of other members are never parsed.
    with_doc = members.withColumn("_parsed", F.when(is_json, F.from_json(wrapped, _WRAPPED, _STRICT)))
    doc = F.get("_parsed.x", F.lit(0))
    well_formed = (F.col(f"_parsed.{CORRUPT_COLUMN}").isNull() & F.col("_parsed.done")
                   & (F.size("_parsed.x") == 1) & doc.isNotNull() & ~_has_wrong_extras(doc))
    reason = (F.when(~is_json, F.lit("not_json"))
              .when(~F.coalesce(well_formed, F.lit(False)), F.lit("malformed")))
    return (with_doc.withColumn("reason", reason)
            .withColumn("loadable", F.col("reason").isNull())
            .withColumn("doc", F.when(F.col("loadable"), doc))
            .drop("_parsed"))


def rejected_members(parsed: DataFrame) -> DataFrame:
    """The quarantine: members the load does not take, with the reason."""
    return parsed.where(~F.col("loadable")).select("archive", "member_pos", "member", "reason")


def loadable_documents(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("loadable")).drop("reason", "loadable")


def _size_or_zero(arr: Column) -> Column:
    """Length of a list, 0 when it is NULL (whatever the session's size-of-NULL setting)."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def _sum_ints(arr: Column) -> Column:
    """Sum of an integer list; 0 for an empty or NULL list."""
    return F.coalesce(F.aggregate(arr, F.lit(0), lambda acc, x: acc + x), F.lit(0))


def innings_count(doc: Column) -> Column:
    return _size_or_zero(doc["innings"]).cast("bigint")


def over_ball_counts(innings: Column) -> Column:
    """Balls per over of one innings element (NULL when it has no overs list)."""
    return F.transform(innings["overs"], lambda o: _size_or_zero(o["deliveries"]))


def innings_ball_count(innings: Column) -> Column:
    """Balls in one innings element."""
    return _sum_ints(over_ball_counts(innings))


def innings_ball_counts(doc: Column) -> Column:
    """Balls per innings element of a document."""
    return F.transform(doc["innings"], innings_ball_count)


def ball_count(doc: Column) -> Column:
    """Balls over all innings of a document."""
    return _sum_ints(innings_ball_counts(doc)).cast("bigint")


def prefix_sums(counts: Column) -> Column:
    """Running sums of an integer list from 0: [a, b, c] -> [0, a, a+b, a+b+c].

    The list is read once; an expression inside the lambda would be evaluated
    anew for each element.
    """
    return F.aggregate(counts, F.array(F.lit(0)),
                       lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))
