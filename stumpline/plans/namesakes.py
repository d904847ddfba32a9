"""Players who share a name, and names that are spelled in more than one way."""

from __future__ import annotations

import unicodedata
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path, work_table
from ..sources.tables import TABLE_FILES, dataset_path, read_members
from .load import (NAME_ROLES, accepted_players, ball_rows, deliveries_table, parse_load,
                   resolve_names)

# Letters with an accent and the letters below them, for the alphabets up to U+1FFF.
ACCENTED = {chr(c): unicodedata.normalize("NFD", chr(c))[0] for c in range(0xC0, 0x2000)
            if len(unicodedata.normalize("NFD", chr(c))) > 1}


def repair_namesakes(members: DataFrame, root: str) -> DataFrame:
    """Credit each ball to the person its own document names, and list what that changes.

    The load looks every name up in one registry, so the balls of a namesake go
    to whoever had the name first. Here the registry of the ball's own document
    decides, and only names it lacks keep the load's result. The repaired balls
    are written under ``root``, which must not hold that table yet.
    """
    load = parse_load(members)
    accepted = accepted_players(load)
    balls = resolve_names(work_table(ball_rows(load), "balls"), accepted)
    own = load.documents.select("match_id", F.col("doc.info.registry.people").alias("own_ids"))
    changes = F.filter(F.array(*[
        F.struct(F.lit(role).alias("role"), F.col(name).alias("name"),
                 F.col(loaded).alias("loaded_registry"),
                 F.try_element_at("own_ids", F.col(name)).alias("own_registry"))
        for name, loaded, role in NAME_ROLES]),
        lambda c: c["own_registry"].isNotNull() & ~c["own_registry"].eqNullSafe(c["loaded_registry"]))
    repaired = balls.join(own, "match_id", "left").withColumn("changes", changes)
    for name, loaded, _ in NAME_ROLES:
        repaired = repaired.withColumn(
            loaded, F.coalesce(F.try_element_at("own_ids", F.col(name)), F.col(loaded)))
    columns = deliveries_table(repaired).columns
    stored = work_table(repaired.select(*columns, "changes"), "repaired")
    stored.select(*columns).write.parquet(dataset_path(root, TABLE_FILES["deliveries"]))
    return stored.select(F.col("id").alias("delivery_id"), F.inline("changes"))


def run_namesake_repair(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, f"repaired-{uuid.uuid4().hex[:12]}")
    return repair_namesakes(read_members(spark, base), root)


def plain_name(name: Column) -> Column:
    """A name in lower case, without accents and with single spaces."""
    bare = F.translate(name, "".join(ACCENTED), "".join(ACCENTED.values()))
    bare = F.regexp_replace(F.lower(bare), "[̀-ͯ]", "")
    return F.trim(F.regexp_replace(bare, r"\s+", " "))


def one_letter_less(name: Column) -> Column:
    """The name itself and each form of it that lacks one letter."""
    shorter = F.transform(F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(
        F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name))))
    return F.array_distinct(F.concat(F.array(name), shorter))


def link_names(entries: DataFrame, players: DataFrame) -> DataFrame:
    """The registered name that each different ``written`` name most likely stands for.

    Names are compared without case, accents and repeated spaces. Two names are
    close when they are one error apart: a letter left out, added or replaced, or
    two neighbours swapped. Such names always agree once each lacks at most one
    letter, so one equality join finds them all. Without a close name, or with
    several that are equally close, ``linked_name`` is NULL.
    """
    written = entries.select("written").distinct().withColumn("left", plain_name(F.col("written")))
    names = players.select("name").distinct().withColumn("right", plain_name(F.col("name")))
    blocked = lambda rows, plain: rows.where(F.length(plain) > 0).withColumn(
        "block", F.explode(one_letter_less(F.col(plain))))
    pairs = (blocked(written, "left").join(blocked(names, "right"), "block").drop("block").distinct())
    edits = F.levenshtein("left", "right")
    letters = lambda plain: F.array_sort(F.split(plain, ""))
    # A swap counts as two edits to levenshtein, but keeps the letters.
    swapped = (edits == 2) & (letters("left") == letters("right"))
    close = (pairs.withColumn("errors", F.when(swapped, 1).otherwise(edits)).where("errors <= 1")
             .groupBy("written", "errors").agg(F.min("name").alias("name"), F.count(F.lit(1)).alias("n")))
    best = close.groupBy("written").agg(F.min_by(F.struct("name", "n"), "errors").alias("best"))
    return written.join(best, "written", "left").select(
        "written", F.when(F.col("best.n") == 1, F.col("best.name")).alias("linked_name"))
