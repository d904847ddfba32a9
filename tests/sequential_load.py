"""A plain-Python, one-member-at-a-time loader used as the brute-force check.

It follows the load rules directly: members in (archive, member_pos) order,
registry claims accepted only when both name and id are still free, names
resolved against players accepted so far, defaults for absent fields.
"""

from __future__ import annotations

import json


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"))
    return str(v)


def _int(v):
    return v if isinstance(v, int) and not isinstance(v, bool) else None


def _first(lst, i=0):
    if isinstance(lst, list) and len(lst) > i and lst[i] is not None:
        return _text(lst[i])
    return ""


def _kinds_ok(doc) -> bool:
    """Fields the load reads have the declared JSON kinds."""
    def is_obj(v):
        return v is None or isinstance(v, dict)

    def is_list(v):
        return v is None or isinstance(v, list)

    def is_long(v):
        return v is None or (isinstance(v, int) and not isinstance(v, bool))

    def is_num(v):
        return v is None or (isinstance(v, (int, float)) and not isinstance(v, bool))

    info = doc.get("info")
    if not is_obj(info):
        return False
    info = info or {}
    for key in ("event", "officials", "outcome", "toss", "registry"):
        if not is_obj(info.get(key)):
            return False
    for key in ("dates", "player_of_match"):
        if not is_list(info.get(key)):
            return False
    for key in ("match_type_number", "overs"):
        if not is_long(info.get(key)):
            return False
    if not is_long((info.get("event") or {}).get("match_number")):
        return False
    for key in ("match_referees", "reserve_umpires", "tv_umpires", "umpires"):
        if not is_list((info.get("officials") or {}).get(key)):
            return False
    outcome = info.get("outcome") or {}
    if not is_obj(outcome.get("by")) or not is_long((outcome.get("by") or {}).get("wickets")):
        return False
    if not is_obj((info.get("registry") or {}).get("people")):
        return False
    innings = doc.get("innings")
    if not is_list(innings):
        return False
    for inn in innings or []:
        if not is_obj(inn):
            return False
        inn = inn or {}
        if not is_obj(inn.get("target")) or not is_list(inn.get("overs")):
            return False
        target = inn.get("target") or {}
        if not is_num(target.get("overs")) or not is_long(target.get("runs")):
            return False
        for ov in inn.get("overs") or []:
            if not is_obj(ov):
                return False
            ov = ov or {}
            if not is_num(ov.get("over")) or not is_list(ov.get("deliveries")):
                return False
            for d in ov.get("deliveries") or []:
                if not is_obj(d):
                    return False
                d = d or {}
                runs = d.get("runs")
                if not is_obj(runs) or not is_long((runs or {}).get("batter")) \
                        or not is_long((runs or {}).get("total")):
                    return False
                if not is_list(d.get("wickets")):
                    return False
                for w in d.get("wickets") or []:
                    if not is_obj(w) or not is_list((w or {}).get("fielders")):
                        return False
                    for f in (w or {}).get("fielders") or []:
                        if not is_obj(f):
                            return False
    return True


def classify(member: str, body: str):
    """The parsed document, or None and the reason it is not loadable."""
    if not member.endswith(".json"):
        return None, "not_json"
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None, "malformed"
    if not isinstance(doc, dict) or not _kinds_ok(doc):
        return None, "malformed"
    return doc, None


def sequential_load(members: list[dict]) -> dict[str, list[tuple]]:
    unique = {}
    for m in members:
        unique.setdefault((m["archive"], m["member_pos"]), m)
    ordered = sorted(unique.values(), key=lambda m: (m["archive"].encode(), m["member_pos"]))
    players: dict[str, tuple[str, int]] = {}
    taken: set[str] = set()
    out = {k: [] for k in ("players", "matches", "innings", "deliveries", "rejected", "claims",
                           "unresolved")}
    match_id = inning_id = ball_id = 0
    for m in ordered:
        doc, reason = classify(m["member"], m["body"])
        if reason:
            out["rejected"].append((m["archive"], m["member_pos"], m["member"], reason))
            continue
        match_id += 1
        info = doc.get("info") or {}
        people = (info.get("registry") or {}).get("people") or {}
        for pos, (name, reg) in enumerate(people.items()):
            reg = _text(reg)
            out["claims"].append((m["archive"], m["member_pos"], pos, name, reg))
            if reg is None:
                continue
            if name not in players and reg not in taken:
                players[name] = (reg, match_id)
                taken.add(reg)
                out["players"].append((name, reg))
        officials = info.get("officials") or {}
        event = info.get("event") or {}
        outcome = info.get("outcome") or {}
        toss = info.get("toss") or {}

        def t(v):
            v = _text(v)
            return "" if v is None else v

        def n(v):
            v = _int(v)
            return 0 if v is None else v
        out["matches"].append((
            match_id, t(info.get("city")), _first(info.get("dates")), t(event.get("name")),
            n(event.get("match_number")), t(info.get("gender")), t(info.get("match_type")),
            n(info.get("match_type_number")), _first(officials.get("match_referees")),
            _first(officials.get("reserve_umpires")), _first(officials.get("tv_umpires")),
            _first(officials.get("umpires")), _first(officials.get("umpires"), 1),
            t(outcome.get("winner")), n((outcome.get("by") or {}).get("wickets")),
            n(info.get("overs")), _first(info.get("player_of_match")), t(info.get("season")),
            t(info.get("team_type")), t(info.get("venue")), t(toss.get("decision")),
            t(toss.get("winner"))))

        def resolve(name):
            return players[name][0] if name is not None and name in players else None
        for inn in doc.get("innings") or []:
            inn = inn or {}
            inning_id += 1
            target = inn.get("target") or {}
            overs_val = target.get("overs")
            out["innings"].append((inning_id, t(inn.get("team")),
                                   float(overs_val) if overs_val is not None else 0.0,
                                   n(target.get("runs")), match_id))
            for ov in inn.get("overs") or []:
                ov = ov or {}
                over = float(ov["over"]) if ov.get("over") is not None else 0.0
                for d in ov.get("deliveries") or []:
                    d = d or {}
                    ball_id += 1
                    batter = d.get("batter")
                    batter = batter.get("name") if isinstance(batter, dict) else _text(batter)
                    extras = d.get("extras")
                    ex = {k: (n(extras.get(k)) if isinstance(extras, dict) else 0)
                          for k in ("wides", "noballs", "byes", "legbyes")}
                    runs = d.get("runs") or {}
                    wickets = d.get("wickets") or []
                    w = (wickets[0] or {}) if wickets else None
                    out_name = _text(w.get("player_out")) if w is not None else None
                    fielders = (w.get("fielders") or []) if w is not None else []
                    fielder = _text((fielders[0] or {}).get("name")) if fielders else None
                    names = {"batter": batter, "bowler": _text(d.get("bowler")),
                             "non_striker": _text(d.get("non_striker")),
                             "player_out": out_name, "fielder": fielder}
                    ids = {k: resolve(v) for k, v in names.items()}
                    for role, name in names.items():
                        if name is not None and ids[role] is None:
                            out["unresolved"].append((ball_id, role, name))
                    out["deliveries"].append((
                        ball_id, ids["batter"], ids["bowler"], ids["non_striker"], over,
                        n(runs.get("batter")), ex["wides"], ex["noballs"], ex["byes"],
                        ex["legbyes"], sum(ex.values()), n(runs.get("total")), inning_id,
                        bool(wickets), (t(w.get("kind")) if w is not None else None),
                        ids["player_out"], ids["fielder"], match_id))
    return out
