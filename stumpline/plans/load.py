"""The load: archive members to the players, matches, innings and deliveries tables.

Stages, all as Spark plans:

1. members are parsed in the JVM where they were read, and split into
   loadable documents and a quarantine of rejected members;
2. the parsed documents are kept as a work table by column, so later stages
   never re-parse and read only the fields they need, and repeated members
   (same archive and position) are dropped by key;
3. dense ids in load order (archive, then member position) come from range
   partitioned running sums of per-document counts, and ball ids are
   computed inside each document from list positions, so the ball rows need
   no shuffle of their own;
4. registry claims are deduplicated on both name and id in arrival order;
5. names on balls resolve against players accepted in the same or an earlier
   document, through one small name map per match;
6. the tables are written as a new version and committed together.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import (element_or_empty, extras_member, int_or_zero, name_of,
                                 text_or_empty)
from ..operators.claims import accept_claims
from ..operators.dense_ids import dense_positions
from ..schemas import TABLE_DDL
from ..session import scratch_path, work_table
from ..sources.documents import (MEMBER_KEY, ball_count, distinct_members, innings_ball_counts,
                                 innings_count, loadable_documents, over_ball_counts,
                                 parse_members, prefix_sums, rejected_members, spread)
from ..sources.archives import readable_members, stage_archives
from ..sources.store import BatchLog, TableStore, path_exists
from ..sources.tables import MEMBERS_FILE, TABLE_FILES, dataset_path, read_archive_files, read_members

QUARANTINE_FILE = "rejected_members"


@dataclass
class ParsedLoad:
    """Parsed members with load-order ids, shared by all outputs of one load."""

    members: DataFrame      # every distinct member with doc, loadable, reason
    documents: DataFrame    # loadable members with match_id, inning_start, ball_start

    @property
    def quarantine(self) -> DataFrame:
        return rejected_members(self.members)


def parse_distinct(members: DataFrame) -> DataFrame:
    """Parsed, classified and deduplicated members, kept as a work table.

    The work table stores documents by column, so each later job reads only
    the fields it needs.
    """
    parsed = work_table(parse_members(spread(members)).drop("body"), "parsed")
    return distinct_members(parsed)


def parse_load(members: DataFrame, offsets: tuple[int, int, int] = (0, 0, 0),
               order: list[str] | None = None) -> ParsedLoad:
    """Parse, validate and number the members; the result is checkpointed.

    ``offsets`` are the match, innings and ball ids already used, for loads
    that append to earlier ones. ``order`` is the load order, by default
    archive then member position; it must identify a member.
    """
    parsed = parse_distinct(members)
    docs = loadable_documents(parsed)
    order = order or MEMBER_KEY
    counts = docs.select(*dict.fromkeys(MEMBER_KEY + order), F.lit(1).alias("one"),
                         innings_count(F.col("doc")).alias("n_innings"),
                         ball_count(F.col("doc")).alias("n_balls"))
    ids = dense_positions(counts, order,
                          {"match": "one", "inning": "n_innings", "ball": "n_balls"})
    match_off, inning_off, ball_off = offsets
    ids = ids.select(*MEMBER_KEY,
                     (F.col("match_start") + match_off).alias("match_id"),
                     (F.col("inning_start") + inning_off).alias("inning_start"),
                     (F.col("ball_start") + ball_off).alias("ball_start"))
    # The ids are one narrow row per document; each job joins them to the fields it reads.
    return ParsedLoad(parsed, docs.join(work_table(ids, "ids"), MEMBER_KEY))


def registry_claims(documents: DataFrame) -> DataFrame:
    """One row per registry entry of each loadable document, in map order."""
    return documents.select(
        "archive", "member_pos", "match_id",
        F.posexplode(F.col("doc.info.registry.people")).alias("entry_pos", "name", "registry")
    ).select("archive", "member_pos", "match_id", F.col("entry_pos").cast("bigint"),
             "name", "registry")


def accepted_players(load: ParsedLoad) -> DataFrame:
    """Accepted (name, registry) pairs with the match id of their earliest claim."""
    claims = registry_claims(load.documents)
    return accept_claims(claims, "name", "registry", ["match_id", "entry_pos"]).checkpoint(
        eager=True)


def players_table(accepted: DataFrame) -> DataFrame:
    return accepted.select("name", "registry")


def matches_table(load: ParsedLoad) -> DataFrame:
    """One matches row per loadable document, defaults for absent fields."""
    info = F.col("doc.info")
    officials = info["officials"]
    return load.documents.select(
        F.col("match_id").alias("id"),
        text_or_empty(info["city"]).alias("city"),
        element_or_empty(info["dates"], 0).alias("date"),
        text_or_empty(info["event"]["name"]).alias("event_name"),
        int_or_zero(info["event"]["match_number"]).alias("match_number"),
        text_or_empty(info["gender"]).alias("gender"),
        text_or_empty(info["match_type"]).alias("match_type"),
        int_or_zero(info["match_type_number"]).alias("match_type_number"),
        element_or_empty(officials["match_referees"], 0).alias("match_referee"),
        element_or_empty(officials["reserve_umpires"], 0).alias("reserve_umpire"),
        element_or_empty(officials["tv_umpires"], 0).alias("tv_umpire"),
        element_or_empty(officials["umpires"], 0).alias("umpire1"),
        element_or_empty(officials["umpires"], 1).alias("umpire2"),
        text_or_empty(info["outcome"]["winner"]).alias("winner"),
        int_or_zero(info["outcome"]["by"]["wickets"]).alias("win_by_wickets"),
        int_or_zero(info["overs"]).alias("overs"),
        element_or_empty(info["player_of_match"], 0).alias("player_of_match"),
        text_or_empty(info["season"]).alias("season"),
        text_or_empty(info["team_type"]).alias("team_type"),
        text_or_empty(info["venue"]).alias("venue"),
        text_or_empty(info["toss"]["decision"]).alias("toss_decision"),
        text_or_empty(info["toss"]["winner"]).alias("toss_winner"))


def innings_table(load: ParsedLoad) -> DataFrame:
    """One innings row per element of each document's innings list."""
    rows = load.documents.select(
        "match_id", "inning_start",
        F.posexplode(F.col("doc.innings")).alias("pos", "inn"))
    return rows.select(
        (F.col("inning_start") + F.col("pos")).cast("bigint").alias("id"),
        text_or_empty(F.col("inn.team")).alias("team"),
        F.coalesce(F.col("inn.target.overs"), F.lit(0.0)).alias("target_overs"),
        int_or_zero(F.col("inn.target.runs")).alias("target_runs"),
        F.col("match_id").cast("bigint").alias("match_id"))


def ball_values(d: Column) -> list[Column]:
    """What a ball says of itself, with defaults for what it leaves out and names as written."""
    first_wicket = F.get(d["wickets"], 0)
    has_wicket = F.coalesce(d["wickets"].isNotNull() & (F.size(d["wickets"]) > 0), F.lit(False))
    wides = extras_member(d["extras"], "wides")
    no_balls = extras_member(d["extras"], "noballs")
    byes = extras_member(d["extras"], "byes")
    leg_byes = extras_member(d["extras"], "legbyes")
    return [
        name_of(d["batter"]).alias("batter_name"),
        d["bowler"].alias("bowler_name"),
        d["non_striker"].alias("non_striker_name"),
        int_or_zero(d["runs"]["batter"]).alias("runs_batter"),
        wides.alias("wides"), no_balls.alias("no_balls"), byes.alias("byes"),
        leg_byes.alias("leg_byes"),
        (wides + no_balls + byes + leg_byes).alias("runs_extra"),
        int_or_zero(d["runs"]["total"]).alias("runs_total"),
        has_wicket.alias("wicket"),
        F.when(has_wicket, text_or_empty(first_wicket["kind"])).alias("wicket_kind"),
        F.when(has_wicket, first_wicket["player_out"]).alias("player_out_name"),
        F.when(has_wicket, F.get(first_wicket["fielders"], 0)["name"]).alias("fielder_name")]


def ball_rows(load: ParsedLoad) -> DataFrame:
    """Balls with ids, parent ids and the names as written, before resolution.

    Ids are the document's first ball id plus the balls of earlier innings and
    earlier overs plus the position in the over, all read off the lists.
    """
    innings = load.documents.select(
        "match_id", "inning_start", "ball_start",
        prefix_sums(innings_ball_counts(F.col("doc"))).alias("_inn_off"),
        F.posexplode(F.col("doc.innings")).alias("ipos", "inn"))
    overs = innings.select(
        "match_id",
        (F.col("inning_start") + F.col("ipos")).alias("inning_id"),
        (F.col("ball_start") + F.get("_inn_off", F.col("ipos"))).alias("_base"),
        prefix_sums(over_ball_counts(F.col("inn"))).alias("_over_off"),
        F.posexplode(F.col("inn.overs")).alias("opos", "ov"))
    balls = overs.select(
        "match_id", "inning_id",
        (F.col("_base") + F.get("_over_off", F.col("opos"))).alias("_base"),
        F.coalesce(F.col("ov.over"), F.lit(0.0)).alias("over"),
        F.posexplode(F.col("ov.deliveries")).alias("bpos", "d"))
    return balls.select(
        (F.col("_base") + F.col("bpos")).cast("bigint").alias("id"),
        "over", *ball_values(F.col("d")),
        F.col("inning_id").cast("bigint").alias("inning_id"),
        F.col("match_id").cast("bigint").alias("match_id"))


NAME_ROLES = [("batter_name", "batter_id", "batter"), ("bowler_name", "bowler_id", "bowler"),
              ("non_striker_name", "non_striker_id", "non_striker"),
              ("player_out_name", "player_out", "player_out"),
              ("fielder_name", "fielder", "fielder")]


def resolve_names(balls: DataFrame, accepted: DataFrame) -> DataFrame:
    """Add the five resolved ids: a name resolves to the player accepted with
    that exact name in this document or an earlier one, else NULL.

    The distinct names of each match (a few dozen) are resolved with one join
    on name and gathered into one small map per match. The map joins the balls
    on match_id, so rows without a name never meet in one task.
    """
    names = (balls.select("match_id", F.explode(F.array(*[F.col(c) for c, _, _ in NAME_ROLES]))
                          .alias("name"))
             .where(F.col("name").isNotNull()).distinct())
    hits = (names.join(accepted.select("name", "registry", F.col("match_id").alias("_since")),
                       "name")
            .where(F.col("_since") <= F.col("match_id")))
    per_match = hits.groupBy("match_id").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "registry"))).alias("_ids"))
    out = balls.join(per_match, "match_id", "left")
    for name_col, id_col, _ in NAME_ROLES:
        out = out.withColumn(id_col, F.try_element_at("_ids", F.col(name_col)))
    return out.drop("_ids")


def deliveries_table(resolved: DataFrame) -> DataFrame:
    return resolved.select(
        "id", "batter_id", "bowler_id", "non_striker_id", "over", "runs_batter", "wides",
        "no_balls", "byes", "leg_byes", "runs_extra", "runs_total", "inning_id", "wicket",
        "wicket_kind", "player_out", "fielder", "match_id")


def unresolved_names(resolved: DataFrame) -> DataFrame:
    """Every (ball, role) whose document gives a name that did not resolve."""
    roles = resolved.select("id", F.explode(F.array(*[
        F.struct(F.lit(role).alias("role"), F.col(name_col).alias("name"),
                 F.col(id_col).alias("resolved"))
        for name_col, id_col, role in NAME_ROLES])).alias("r"))
    return (roles.where(F.col("r.name").isNotNull() & F.col("r.resolved").isNull())
            .select(F.col("id").alias("delivery_id"), F.col("r.role").alias("role"),
                    F.col("r.name").alias("name")))


def player_clashes(load: ParsedLoad, accepted: DataFrame) -> DataFrame:
    """Claimed but rejected (name, registry) pairs and what was already taken."""
    claims = registry_claims(load.documents).where(F.col("registry").isNotNull())
    firsts = (claims.groupBy("name", "registry")
              .agg(F.min(F.struct("match_id", "archive", "member_pos")).alias("_first")))
    rejected = firsts.join(accepted.select("name", "registry"), ["name", "registry"], "left_anti")
    by_name = accepted.select("name", F.col("registry").alias("accepted_registry"))
    by_id = accepted.select(F.col("name").alias("accepted_name"), "registry")
    out = rejected.join(by_name, "name", "left").join(by_id, "registry", "left")
    return out.select(
        "name", "registry",
        F.col("_first.archive").alias("first_archive"),
        F.col("_first.member_pos").alias("first_member_pos"),
        F.col("accepted_registry").isNotNull().alias("name_taken"),
        F.col("accepted_name").isNotNull().alias("id_taken"),
        "accepted_registry", "accepted_name")


@dataclass
class LoadedTables:
    players: DataFrame
    matches: DataFrame
    innings: DataFrame
    deliveries: DataFrame
    quarantine: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"players": self.players, "matches": self.matches, "innings": self.innings,
                "deliveries": self.deliveries}


def build_tables(members: DataFrame) -> LoadedTables:
    """The four tables and the quarantine of one full load of ``members``."""
    return tables_of(parse_load(members))


def tables_of(load: ParsedLoad) -> LoadedTables:
    """The four tables and the quarantine of parsed members."""
    accepted = accepted_players(load)
    # Balls are read twice, for their names and for the table, but unnested once.
    resolved = resolve_names(work_table(ball_rows(load), "balls"), accepted)
    return LoadedTables(players_table(accepted), matches_table(load), innings_table(load),
                        deliveries_table(resolved), load.quarantine)


def write_load(spark: SparkSession, tables: LoadedTables, root: str) -> str:
    """Write all tables as a new version under ``root`` and make it current."""
    store = TableStore(spark, root)
    version = store.new_version()
    for table, df in tables.as_dict().items():
        df.write.parquet(store.table_path(version, TABLE_FILES[table]))
    tables.quarantine.write.parquet(store.table_path(version, QUARANTINE_FILE))
    store.commit(version)
    return version


def archive_load(spark: SparkSession, members_base: str, root: str) -> DataFrame:
    """Load every member under ``members_base`` into a new table version under ``root``.

    Fails before writing anything when the input is missing. Returns the row
    count of each written table, read back from storage.
    """
    source = dataset_path(members_base, MEMBERS_FILE)
    if not path_exists(spark, source):
        raise FileNotFoundError(f"no archive members at {source}")
    tables = build_tables(read_members(spark, members_base))
    version = write_load(spark, tables, root)
    store = TableStore(spark, root)
    counts = [spark.read.schema(TABLE_DDL[t]).parquet(store.table_path(version, TABLE_FILES[t]))
              .agg(F.lit(t).alias("table_name"), F.count(F.lit(1)).alias("row_count"))
              for t in ("players", "matches", "innings", "deliveries")]
    out = counts[0]
    for df in counts[1:]:
        out = out.unionByName(df)
    return out


def zip_archive_load(spark: SparkSession, files: DataFrame, root: str) -> DataFrame:
    """Load the match documents in ZIP archives and report what each archive gave.

    ``files`` holds archives as binary rows. They are staged under ``root`` and
    loaded into a new version of the four tables; unreadable archives and entries
    stay among the staged entries with their reason.
    """
    entries = stage_archives(spark, files, f"{root}/staged")
    load = parse_load(readable_members(entries))
    write_load(spark, tables_of(load), root)
    listed = entries.groupBy("archive").agg(
        F.count("member_pos").alias("members"),
        F.count_if(F.col("member_pos").isNotNull() & F.col("reason").isNotNull()).alias("unstaged"),
        F.bool_or(F.col("member_pos").isNull()).alias("unreadable"))
    given = load.documents.groupBy("archive").agg(
        F.count(F.lit(1)).alias("documents"), F.sum(innings_count(F.col("doc"))).alias("innings"),
        F.sum(ball_count(F.col("doc"))).alias("deliveries"))
    # An archive without entries has no rows in either, but it could be read.
    counts = ["members", "unstaged", "documents", "innings", "deliveries"]
    return (files.select(F.col("path").alias("archive")).distinct()
            .join(listed, "archive", "left").join(given, "archive", "left")
            .select("archive", (~F.coalesce("unreadable", F.lit(False))).alias("readable"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts]))


def late_documents(parsed: DataFrame, days: int = 30) -> DataFrame:
    """Loadable members that arrived more than ``days`` days after the match date.

    ``parsed`` is the output of :func:`parse_distinct`; no ids are needed.
    """
    date_text = F.get(F.col("doc.info.dates"), 0)
    valid = date_text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    match_day = F.try_to_date(date_text, "yyyy-MM-dd")
    dated = loadable_documents(parsed).where(valid).withColumn("_day", match_day).where(
        F.col("_day").isNotNull())
    micros_per_day = 86_400_000_000
    delay = F.floor((F.unix_micros("modified") - F.unix_date("_day") * F.lit(micros_per_day))
                    / F.lit(micros_per_day)).cast("bigint")
    return (dated.withColumn("delay_days", delay)
            .where(F.col("delay_days") > days)
            .select("archive", "member_pos", "member", date_text.alias("match_date"),
                    "modified", "delay_days"))


def match_file(member: Column) -> Column:
    """The last path segment of a member path: 'late/123.json' -> '123.json'."""
    return F.element_at(F.split(member, "/"), -1)


# Members appended in batches, numbered and claimed in arrival order.
ARRIVAL_ORDER = ["modified", "archive", "member_pos"]

LOADED_MEMBERS_DDL = ("match_id BIGINT, archive STRING, member_pos BIGINT, member STRING, "
                      "modified TIMESTAMP, gender STRING, season STRING, winner STRING, "
                      "innings BIGINT, balls BIGINT")
PLAYERS_SEEN_DDL = "name STRING, registry STRING, match_id BIGINT, entry_pos BIGINT"


def append_members(spark: SparkSession, log: BatchLog, batch: DataFrame, batch_id: int) -> None:
    """Append one batch of members to the tables under ``log``, exactly once.

    Ids continue after those of committed batches and follow arrival order
    within the batch; players accepted earlier keep their names and ids, and
    the batch's claims are accepted against them. Writes matches, innings,
    deliveries, the quarantine and a summary row per loaded member, then
    commits the batch with its counts.
    """
    if log.committed(batch_id):
        return
    match_off, inning_off, ball_off = log.totals_before(batch_id, 3)
    # A member sent again in a later file has been loaded already.
    loaded = log.read("loaded_members", LOADED_MEMBERS_DDL).select(*MEMBER_KEY)
    batch = batch.join(loaded, MEMBER_KEY, "left_anti")
    parsed = parse_load(batch, offsets=(match_off, inning_off, ball_off), order=ARRIVAL_ORDER)
    attempt = log.new_attempt()
    earlier = log.read("players_seen", PLAYERS_SEEN_DDL).drop("batch")
    claims = registry_claims(parsed.documents)
    fresh = (claims.join(earlier.select("name"), "name", "left_anti")
             .join(earlier.select("registry"), "registry", "left_anti"))
    new_players = accept_claims(fresh, "name", "registry", ["match_id", "entry_pos"])
    new_players.write.parquet(log.attempt_path(batch_id, attempt, "players_seen"))
    accepted = earlier.unionByName(
        spark.read.parquet(log.attempt_path(batch_id, attempt, "players_seen")))
    tables = {
        "matches": matches_table(parsed),
        "innings": innings_table(parsed),
        "deliveries": deliveries_table(resolve_names(ball_rows(parsed), accepted)),
    }
    for name, df in tables.items():
        df.write.parquet(log.attempt_path(batch_id, attempt, TABLE_FILES[name]))
    parsed.quarantine.write.parquet(log.attempt_path(batch_id, attempt, QUARANTINE_FILE))
    info = F.col("doc.info")
    summary = parsed.documents.select(
        "match_id", "archive", "member_pos", "member", "modified",
        text_or_empty(info["gender"]).alias("gender"),
        text_or_empty(info["season"]).alias("season"),
        text_or_empty(info["outcome"]["winner"]).alias("winner"),
        innings_count(F.col("doc")).alias("innings"),
        ball_count(F.col("doc")).alias("balls"))
    summary.write.parquet(log.attempt_path(batch_id, attempt, "loaded_members"))
    totals = spark.read.parquet(log.attempt_path(batch_id, attempt, "loaded_members")).agg(
        F.count(F.lit(1)), F.sum("innings"), F.sum("balls")).first()
    log.commit(batch_id, attempt, [totals[0], totals[1] or 0, totals[2] or 0])


def write_table(spark: SparkSession, df: DataFrame, root: str, dataset: str,
                schema: str | None = None) -> DataFrame:
    """Write one table as a new committed version under ``root`` and read it back."""
    store = TableStore(spark, root)
    version = store.new_version()
    df.write.parquet(store.table_path(version, dataset))
    store.commit(version)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(store.table_path(version, dataset))


# Jobs reading staged members under a base folder; each writes its table
# under the session's shared folder and returns what was written.

def run_load_players(spark: SparkSession, base: str) -> DataFrame:
    players = players_table(accepted_players(parse_load(read_members(spark, base))))
    return write_table(spark, players, scratch_path(spark, "players"), TABLE_FILES["players"],
                       TABLE_DDL["players"])


def run_load_matches(spark: SparkSession, base: str) -> DataFrame:
    matches = matches_table(parse_load(read_members(spark, base)))
    return write_table(spark, matches, scratch_path(spark, "matches"), TABLE_FILES["matches"],
                       TABLE_DDL["matches"])


def run_load_innings(spark: SparkSession, base: str) -> DataFrame:
    innings = innings_table(parse_load(read_members(spark, base)))
    return write_table(spark, innings, scratch_path(spark, "innings"), TABLE_FILES["innings"],
                       TABLE_DDL["innings"])


def run_load_deliveries(spark: SparkSession, base: str) -> DataFrame:
    load = parse_load(read_members(spark, base))
    balls = deliveries_table(resolve_names(ball_rows(load), accepted_players(load)))
    return write_table(spark, balls, scratch_path(spark, "deliveries"),
                       TABLE_FILES["deliveries"], TABLE_DDL["deliveries"])


def run_validate_match_json(spark: SparkSession, base: str) -> DataFrame:
    rejected = rejected_members(parse_distinct(read_members(spark, base)))
    return write_table(spark, rejected, scratch_path(spark, "quarantine"), QUARANTINE_FILE,
                       "archive STRING, member_pos BIGINT, member STRING, reason STRING")


def run_registry_claims(spark: SparkSession, base: str) -> DataFrame:
    documents = loadable_documents(parse_distinct(read_members(spark, base)))
    return registry_claims(documents.withColumn("match_id", F.lit(0))).drop("match_id")


def run_player_clashes(spark: SparkSession, base: str) -> DataFrame:
    load = parse_load(read_members(spark, base))
    return player_clashes(load, accepted_players(load))


def run_unresolved_names(spark: SparkSession, base: str) -> DataFrame:
    load = parse_load(read_members(spark, base))
    return unresolved_names(resolve_names(ball_rows(load), accepted_players(load)))


def run_late_documents(spark: SparkSession, base: str, days: int = 30) -> DataFrame:
    return late_documents(parse_distinct(read_members(spark, base)), days)


def run_archive_members(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, f"staged-{uuid.uuid4().hex[:12]}")
    return readable_members(stage_archives(spark, read_archive_files(spark, base), root))


def run_zip_archive_load(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, f"from-archives-{uuid.uuid4().hex[:12]}")
    return zip_archive_load(spark, read_archive_files(spark, base), root)


def run_archive_load(spark: SparkSession, base: str) -> DataFrame:
    return archive_load(spark, base, scratch_path(spark, "warehouse"))
