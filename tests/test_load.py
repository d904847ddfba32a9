"""The Spark load agrees with a one-member-at-a-time loader, on staged members
and on small invented archives with the awkward cases."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stumpline.plans import batting, load, results
from stumpline.sources.tables import read_members

from .sequential_load import sequential_load

MEMBER_DDL = "archive string, member_pos bigint, member string, modified timestamp, body string"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def _norm(rows):
    return sorted(tuple(rows_) for rows_ in rows)


def check_against_sequential(spark, members_df):
    members = [r.asDict() for r in members_df.collect()]
    expected = sequential_load(members)
    parsed = load.parse_load(members_df)
    accepted = load.accepted_players(parsed)
    resolved = load.resolve_names(load.ball_rows(parsed), accepted)
    assert _rows(load.players_table(accepted)) == sorted(expected["players"])
    assert _rows(load.matches_table(parsed)) == _norm(expected["matches"])
    assert _rows(load.innings_table(parsed)) == _norm(expected["innings"])
    assert _rows(load.deliveries_table(resolved)) == _norm(expected["deliveries"])
    assert _rows(parsed.quarantine) == sorted(expected["rejected"])
    claims = load.registry_claims(parsed.documents).drop("match_id")
    assert _rows(claims) == sorted(expected["claims"])
    assert _rows(load.unresolved_names(resolved)) == sorted(expected["unresolved"])


def test_staged_members_match_sequential_load(spark, sf001):
    check_against_sequential(spark, read_members(spark, sf001))


def test_odd_members_match_sequential_load(spark, odd):
    check_against_sequential(spark, read_members(spark, odd))


# Invented match documents, made up for the test (names, teams and ids are fictional).
GOLDEN = [
    ("README.txt", "Match files in this archive."),
    ("30.json", {"info": {
        "city": "Port Elm", "dates": ["2019-05-01", "2019-05-02"],
        "event": {"name": "Elm Cup", "match_number": 1}, "gender": "male", "match_type": "T20",
        "match_type_number": 701,
        "officials": {"match_referees": ["R Ref"], "reserve_umpires": ["S Spare"],
                      "tv_umpires": ["T Telly"], "umpires": ["U Ump", "V Ump"]},
        "outcome": {"winner": "Avalon", "by": {"runs": 3}}, "overs": 20,
        "player_of_match": ["A Ash", "C Cole"], "season": 2019, "team_type": "international",
        "venue": "Elm Oval", "toss": {"decision": "bat", "winner": "Avalon"},
        "registry": {"people": {"A Ash": "a1", "B Birch": "b1", "C Cole": "c1", "D Dunn": "d1",
                                "U Ump": "u1"}}},
        "innings": [
            {"team": "Avalon", "overs": [
                {"over": 0, "deliveries": [
                    {"batter": "A Ash", "bowler": "C Cole", "non_striker": "B Birch",
                     "runs": {"batter": 4, "total": 4}},
                    {"batter": "A Ash", "bowler": "C Cole", "non_striker": "B Birch",
                     "extras": {"wides": 1}, "runs": {"batter": 0, "total": 1}}]},
                {"over": 1, "deliveries": [
                    {"batter": "A Ash", "bowler": "C Cole", "non_striker": "B Birch",
                     "wickets": [{"kind": "caught", "player_out": "A Ash",
                                  "fielders": [{"name": "F Fox"}]}]}]}]},
            {"team": "Borea", "target": {"overs": 12.4, "runs": 6}, "overs": [
                {"over": 0, "deliveries": [
                    {"batter": "C Cole", "bowler": "A Ash", "non_striker": "D Dunn",
                     "extras": {"noballs": 1}, "runs": {"batter": 1, "total": 2}}]}]}]}),
    ("10.json", {"info": {
        "gender": "male", "season": "2019/20", "outcome": {"winner": "Borea", "by": {"wickets": 7}},
        "registry": {"people": {"A Ash": "a2", "B Birch-Hall": "b1"}}},
        "innings": [
            {"team": "Avalon", "overs": [{"over": 0, "deliveries": [
                {"batter": {"name": "A Ash"}, "bowler": "C Cole", "non_striker": "B Birch-Hall",
                 "extras": 3, "runs": {"batter": 6, "total": 6}},
                {"batter": "B Birch-Hall", "bowler": "C Cole", "non_striker": "A Ash",
                 "runs": {"batter": 2, "total": 2},
                 "wickets": [{"kind": "run out", "player_out": "A Ash",
                              "fielders": [{"name": "D Dunn"}, {"name": "C Cole"}]},
                             {"kind": "retired hurt", "player_out": "B Birch-Hall"}]}]}]},
            {"team": "Borea", "target": {"overs": 20, "runs": 9}, "overs": [{"over": 0, "deliveries": [
                {"batter": "C Cole", "bowler": "A Ash", "non_striker": "D Dunn",
                 "runs": {"batter": 3, "total": 3}},
                {"batter": "D Dunn", "bowler": "A Ash", "non_striker": "C Cole",
                 "extras": {"legbyes": 1, "penalty": 5}, "runs": {"batter": 0, "extras": 6, "total": 6}},
                {"batter": "D Dunn", "bowler": "A Ash", "non_striker": "C Cole", "wickets": [],
                 "runs": {"batter": 1, "total": 1}}]}]}]}),
    ("20.json", {"info": {
        "gender": "male", "season": "2019", "outcome": {"result": "no result"},
        "officials": {"umpires": ["U Ump"]}, "registry": {"people": {"E Eden": "a2", "F Fox": "f1"}}},
        "innings": [{"team": "Avalon", "overs": [{"over": 0, "deliveries": [
            {"batter": "E Eden", "bowler": "C Cole", "non_striker": "A Ash", "extras": {"byes": 2},
             "runs": {"batter": 0, "total": 2}},
            {"batter": "E Eden", "bowler": "C Cole", "non_striker": "A Ash",
             "runs": {"batter": 1, "total": 1}},
            {"batter": "E Eden", "bowler": "C Cole", "non_striker": "A Ash",
             "wickets": [{"kind": "bowled", "player_out": "E Eden", "fielders": []}]}]}]}]}),
    ("sub/40.json", {"info": {"gender": "female", "season": "2019", "outcome": {"winner": "Cyra"}},
                     "innings": [{"team": "Cyra"}, {"team": "Dorne"}, {"team": "Cyra"}]}),
    ("50.json", {"info": {"gender": "female", "season": "2019", "outcome": {"winner": "Dorne"}},
                 "innings": [{"team": "Dorne", "overs": []}, {"team": "Cyra", "overs": []}]}),
    ("60.json", {}),
    ("70.JSON", {"info": {"gender": "male"}}),
]


def golden_members(spark, docs=GOLDEN, archive="golden.zip"):
    when = dt.datetime(2020, 1, 1)
    rows = [(archive, i, name, when, body if isinstance(body, str) else json.dumps(body))
            for i, (name, body) in enumerate(docs)]
    return spark.createDataFrame(rows, MEMBER_DDL)


def test_golden_archive_tables(spark):
    members = golden_members(spark)
    tables = load.build_tables(members)
    assert _rows(tables.players) == sorted([
        ("A Ash", "a1"), ("B Birch", "b1"), ("C Cole", "c1"), ("D Dunn", "d1"), ("U Ump", "u1"),
        ("E Eden", "a2"), ("F Fox", "f1")])
    matches = {r.id: r for r in tables.matches.collect()}
    assert [matches[i].winner for i in range(1, 7)] == ["Avalon", "Borea", "", "Cyra", "Dorne", ""]
    assert matches[1].season == "2019" and matches[1].umpire2 == "V Ump"
    assert matches[2].win_by_wickets == 7 and matches[1].win_by_wickets == 0
    assert matches[3].umpire1 == "U Ump" and matches[3].umpire2 == ""
    assert matches[1].player_of_match == "A Ash"
    assert _rows(tables.innings) == [
        (1, "Avalon", 0.0, 0, 1), (2, "Borea", 12.4, 6, 1), (3, "Avalon", 0.0, 0, 2),
        (4, "Borea", 20.0, 9, 2), (5, "Avalon", 0.0, 0, 3), (6, "Cyra", 0.0, 0, 4),
        (7, "Dorne", 0.0, 0, 4), (8, "Cyra", 0.0, 0, 4), (9, "Dorne", 0.0, 0, 5),
        (10, "Cyra", 0.0, 0, 5)]
    balls = _rows(tables.deliveries)
    assert balls[0] == (1, "a1", "c1", "b1", 0.0, 4, 0, 0, 0, 0, 0, 4, 1, False, None, None,
                        None, 1)
    assert balls[2] == (3, "a1", "c1", "b1", 1.0, 0, 0, 0, 0, 0, 0, 0, 1, True, "caught", "a1",
                        None, 1)
    assert balls[5] == (6, None, "c1", "a1", 0.0, 2, 0, 0, 0, 0, 0, 2, 3, True, "run out", "a1",
                        "d1", 2)
    assert balls[7] == (8, "d1", "a1", "c1", 0.0, 0, 0, 0, 0, 1, 1, 6, 4, False, None, None,
                        None, 2)
    assert balls[11] == (12, "a2", "c1", "a1", 0.0, 0, 0, 0, 0, 0, 0, 0, 5, True, "bowled", "a2",
                         None, 3)
    assert _rows(tables.quarantine) == [("golden.zip", 0, "README.txt", "not_json"),
                                        ("golden.zip", 7, "70.JSON", "not_json")]


def test_golden_archive_reports(spark):
    tables = load.build_tables(golden_members(spark))
    m, i, d, p = tables.matches, tables.innings, tables.deliveries, tables.players
    assert [tuple(r) for r in results.win_records(m, i).collect()] == [
        ("2019/20", "male", "Borea", 1, 1, 100.0),
        ("2019", "female", "Cyra", 1, 2, 50.0),
        ("2019", "female", "Dorne", 1, 2, 50.0),
        ("2019", "male", "Avalon", 1, 2, 50.0)]
    assert [tuple(r) for r in results.best_team_by_gender(m, i, "2019").collect()] == [
        ("female", "Cyra", 50.0), ("male", "Avalon", 50.0)]
    assert [tuple(r) for r in batting.top_strike_rates(d, i, m, p, "2019/20", 10).collect()] == [
        ("A Ash", 600.0), ("C Cole", 300.0), ("D Dunn", 50.0)]
    assert sorted(tuple(r) for r in batting.head_to_head(d, p, "C Cole").collect()) == [
        ("A Ash", 4, 10, 250.0), ("E Eden", 3, 1, 33.33333333333333)]


def test_golden_archive_matches_sequential(spark):
    check_against_sequential(spark, golden_members(spark))


# Made-up odd members: broken JSON, wrong kinds, empty lists, nulls and a repeated row.
ODD_DOCS = [
    ("a.json", '{"info": {"season": 2019, "dates": [], "city": null, "officials": {"umpires": []}},'
               ' "innings": [{"team": null, "overs": [{"over": 3, "deliveries": [{"batter": "X",'
               ' "wickets": [{"kind": null, "fielders": [{"name": "sub (Y Z)"}]}]}]}]}]}'),
    ("b.json", '{"info": {"season": "2020"'),
    ("c.json", '{"info": {"overs": "twenty"}}'),
    ("d.json", '{"innings": {"team": "A"}}'),
    ("e.json", '[]'),
    ("f.json", ''),
    ("late/g.json", '{"info": {"registry": {"people": {"P": "1", "Q": "1", "S": null, "R": "2"}}},'
                    ' "innings": [{"team": "T", "overs": [{"over": 0, "deliveries": [{"batter":'
                    ' "Q", "bowler": "P", "non_striker": "R", "runs": {"batter": 2, "total": 2}}]}]}]}'),
    ("h.json", '  {"info": {"player_of_match": ["Z"], "toss": {"decision": "field"}}}  '),
    ("i.json", '\n{"info": {"gender": "female"}}\n\t '),
    ("j.json", '{"info": {"gender": "male"}} and more'),
    ("k.json", '"just text"'),
]


def test_odd_documents_match_sequential(spark):
    members = golden_members(spark, ODD_DOCS, "odd.zip")
    repeated = members.union(members.where("member_pos = 0"))
    check_against_sequential(spark, repeated)


def test_archive_load_counts_and_missing_input(spark, sf001, tmp_path):
    counts = {r.table_name: r.row_count
              for r in load.archive_load(spark, sf001, str(tmp_path / "wh")).collect()}
    members = [r.asDict() for r in read_members(spark, sf001).collect()]
    expected = sequential_load(members)
    assert counts == {t: len(expected[t]) for t in ("players", "matches", "innings", "deliveries")}
    with pytest.raises(FileNotFoundError):
        load.archive_load(spark, str(tmp_path / "missing"), str(tmp_path / "wh2"))


# Invented bodies that are not one well-formed object, or hold a wrong kind of value.
BAD_BODIES = [
    "{'info': {}}", '{"info":{}}{"info":{}}', '{"info":{}} junk }', '{"info": {"overs": NaN}}', "null",
    "[{}]", "{}, {}", "", '{"info":', '{"info": {"overs": "many"}}',
    *['{"innings":[{"overs":[{"over":0,"deliveries":[{"batter":"A","extras":{"wides":%s}}]}]}]}' % wrong
      for wrong in ('"x"', '{"a": 1}', "1.0", "[1]")]]


def test_malformed_bodies_are_quarantined(spark):
    good = ["{}", ' {"info": {}, "other": [1]}\n',
            '{"innings":[{"overs":[{"over":0,"deliveries":[{"batter":"A","extras":{"wides":2,"byes":null}}]}]}]}']
    rows = [("a.zip", i, f"{i}.json", dt.datetime(2020, 1, 1), body)
            for i, body in enumerate(good + BAD_BODIES)]
    parsed = load.parse_distinct(spark.createDataFrame(rows, MEMBER_DDL))
    reasons = {r.member_pos: r.reason for r in parsed.collect()}
    assert reasons == {i: None if i < len(good) else "malformed" for i in range(len(rows))}


@pytest.mark.parametrize("extras", ['{"penalty": 1.5}', '{"other": {"wides": "x"}}', '{"wides": 2, "penalty": []}'])
def test_members_of_extras_that_are_not_counted_never_reject(spark, extras):
    body = ('{"innings":[{"overs":[{"over":0,"deliveries":[{"batter":"A","extras":%s}]}]}]}' % extras)
    members = spark.createDataFrame([("a.zip", 0, "1.json", None, body)],
                                    "archive string, member_pos bigint, member string, "
                                    "modified timestamp, body string")
    tables = load.build_tables(members)
    assert tables.quarantine.count() == 0
    assert [r.wides for r in tables.deliveries.collect()] == [2 if "2" in extras else 0]


def test_late_documents_match_python(spark, sf001):
    from .sequential_load import classify
    members = read_members(spark, sf001)
    expected = []
    for m in members.collect():
        doc, reason = classify(m.member, m.body)
        if reason:
            continue
        dates = (doc.get("info") or {}).get("dates") or []
        text = dates[0] if dates else None
        try:
            day = dt.datetime.strptime(text, "%Y-%m-%d") if isinstance(text, str) \
                and len(text) == 10 else None
        except ValueError:
            day = None
        if day is None:
            continue
        delay = (m.modified - day).days
        if delay > 30:
            expected.append((m.archive, m.member_pos, m.member, text, m.modified, delay))
    got = load.late_documents(load.parse_distinct(members), 30)
    assert _rows(got) == sorted(expected)


def test_player_clashes_match_sequential(spark, sf001):
    members_df = read_members(spark, sf001)
    members = [r.asDict() for r in members_df.collect()]
    expected_load = sequential_load(members)
    accepted = dict(expected_load["players"])
    by_id = {reg: name for name, reg in expected_load["players"]}
    first = {}
    for archive, pos, _, name, reg in expected_load["claims"]:
        if reg is None or accepted.get(name) == reg:
            continue
        first.setdefault((name, reg), (archive.encode(), pos, archive))
    expected = sorted((name, reg, loc[2], loc[1], name in accepted, reg in by_id,
                       accepted.get(name), by_id.get(reg))
                      for (name, reg), loc in first.items())
    parsed = load.parse_load(members_df)
    got = _rows(load.player_clashes(parsed, load.accepted_players(parsed)))
    assert got == expected
    assert all(r[4] or r[5] for r in got)
