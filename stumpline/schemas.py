"""Declared schemas: the match document read by the loader and the four tables.

The document schema lists only the keys the load reads; unknown keys are
ignored. Fields whose JSON shape varies (``batter`` may be a name or an object,
``extras`` an object or a bare number) are declared as text, which keeps the raw
JSON of a non-string value so later expressions can look inside it.
"""

from __future__ import annotations

from pyspark.sql import types as T

CORRUPT_COLUMN = "_corrupt_record"

DOCUMENT_DDL = """
info STRUCT<
  city: STRING,
  dates: ARRAY<STRING>,
  event: STRUCT<name: STRING, match_number: BIGINT>,
  gender: STRING,
  match_type: STRING,
  match_type_number: BIGINT,
  officials: STRUCT<match_referees: ARRAY<STRING>, reserve_umpires: ARRAY<STRING>,
                    tv_umpires: ARRAY<STRING>, umpires: ARRAY<STRING>>,
  outcome: STRUCT<winner: STRING, by: STRUCT<wickets: BIGINT>>,
  overs: BIGINT,
  player_of_match: ARRAY<STRING>,
  season: STRING,
  team_type: STRING,
  venue: STRING,
  toss: STRUCT<decision: STRING, winner: STRING>,
  registry: STRUCT<people: MAP<STRING, STRING>>>,
innings ARRAY<STRUCT<
  team: STRING,
  target: STRUCT<overs: DOUBLE, runs: BIGINT>,
  overs: ARRAY<STRUCT<
    over: DOUBLE,
    deliveries: ARRAY<STRUCT<
      batter: STRING,
      bowler: STRING,
      non_striker: STRING,
      runs: STRUCT<batter: BIGINT, total: BIGINT>,
      extras: STRING,
      wickets: ARRAY<STRUCT<kind: STRING, player_out: STRING,
                            fielders: ARRAY<STRUCT<name: STRING>>>>>>>>>>
"""

DOCUMENT_SCHEMA = " ".join(DOCUMENT_DDL.split())

MEMBER_SCHEMA = T.StructType([
    T.StructField("archive", T.StringType()),
    T.StructField("member_pos", T.LongType()),
    T.StructField("member", T.StringType()),
    T.StructField("modified", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

PLAYERS_DDL = "name STRING, registry STRING"

MATCHES_DDL = (
    "id BIGINT, city STRING, date STRING, event_name STRING, match_number BIGINT, "
    "gender STRING, match_type STRING, match_type_number BIGINT, match_referee STRING, "
    "reserve_umpire STRING, tv_umpire STRING, umpire1 STRING, umpire2 STRING, "
    "winner STRING, win_by_wickets BIGINT, overs BIGINT, player_of_match STRING, "
    "season STRING, team_type STRING, venue STRING, toss_decision STRING, toss_winner STRING")

INNINGS_DDL = "id BIGINT, team STRING, target_overs DOUBLE, target_runs BIGINT, match_id BIGINT"

DELIVERIES_DDL = (
    "id BIGINT, batter_id STRING, bowler_id STRING, non_striker_id STRING, over DOUBLE, "
    "runs_batter BIGINT, wides BIGINT, no_balls BIGINT, byes BIGINT, leg_byes BIGINT, "
    "runs_extra BIGINT, runs_total BIGINT, inning_id BIGINT, wicket BOOLEAN, "
    "wicket_kind STRING, player_out STRING, fielder STRING, match_id BIGINT")


TABLE_DDL = {
    "players": PLAYERS_DDL,
    "matches": MATCHES_DDL,
    "innings": INNINGS_DDL,
    "deliveries": DELIVERIES_DDL,
}

# Dismissal kinds credited to the bowler, as exact text.
BOWLER_WICKET_KINDS = ["bowled", "caught", "lbw", "stumped", "caught and bowled", "hit wicket"]
