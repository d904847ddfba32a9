"""ZIP archives read into member rows in archive order, then loaded."""

from __future__ import annotations

import datetime as dt
import io
import json
import zipfile

import pytest
from pyspark.sql import functions as F

from stumpline.plans import load
from stumpline.sources.archives import archive_entries, read_archives, stage_archives

from .test_load import GOLDEN, golden_members


def test_zip_members_in_archive_order(spark, tmp_path):
    folder = tmp_path / "drop"
    folder.mkdir()
    with zipfile.ZipFile(folder / "golden.zip", "w") as archive:
        for name, body in GOLDEN:
            archive.writestr(name, body if isinstance(body, str) else json.dumps(body))
    members = read_archives(spark, str(folder))
    rows = sorted((r.member_pos, r.member) for r in members.collect())
    assert rows == [(i, name) for i, (name, _) in enumerate(GOLDEN)]
    from_zip = load.build_tables(members.withColumn("archive", F.lit("golden.zip")))
    from_rows = load.build_tables(golden_members(spark))
    for table in ("players", "matches", "innings", "deliveries"):
        a = sorted(tuple(r) for r in getattr(from_zip, table).collect())
        b = sorted(tuple(r) for r in getattr(from_rows, table).collect())
        assert a == b, table


def test_loose_files_load_like_members(spark, tmp_path):
    from stumpline.sources.archives import read_loose_files
    folder = tmp_path / "loose"
    (folder / "sub").mkdir(parents=True)
    docs = {"a30.json": GOLDEN[1][1], "b10.json": GOLDEN[2][1], "sub/c20.json": GOLDEN[3][1],
            "notes.txt": "not a match"}
    for name, body in docs.items():
        (folder / name).write_text(body if isinstance(body, str) else json.dumps(body))
    members = read_loose_files(spark, str(folder))
    assert members.count() == 4
    tables = load.build_tables(members)
    rejected = [r.member for r in tables.quarantine.collect()]
    assert rejected == ["notes.txt"]
    matches = sorted((r.id, r.winner) for r in tables.matches.collect())
    assert matches == [(1, "Avalon"), (2, "Borea"), (3, "")]
    assert tables.deliveries.count() == 12


def zipped(entries: dict) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for name, body in entries.items():
            archive.writestr(name, body)
    return out.getvalue()


def file_rows(spark, contents: dict):
    rows = [(path, dt.datetime(2024, 5, 1), len(c), bytearray(c)) for path, c in contents.items()]
    return spark.createDataFrame(
        rows, "path string, modificationTime timestamp, length bigint, content binary")


def invented_drop() -> dict:
    """Archives made up for the test: good, damaged and incomplete ones."""
    docs = {name: body if isinstance(body, str) else json.dumps(body) for name, body in GOLDEN}
    good = zipped({**docs, "late/": "", "latin.json": "M\u00e1laga".encode("latin-1")})
    damaged = zipped({"a.json": "x" * 50, "b.txt": ""}).replace(b"x" * 50, b"x" * 49 + b"y")
    return {"good.zip": good, "damaged.zip": damaged, "cut.zip": good[:-40],
            "page.zip": b"<html>not found</html>", "bare.zip": zipped({})}


def test_damaged_archives_and_entries_are_set_aside(spark, tmp_path):
    drop, root = invented_drop(), str(tmp_path / "staged")
    entries = stage_archives(spark, file_rows(spark, drop), root).collect()
    reasons = {(r.archive, r.member): r.reason for r in entries if r.reason}
    assert reasons == {("good.zip", "latin.json"): "entry is not UTF-8 text",
                       ("damaged.zip", "a.json"): "entry is damaged",
                       ("cut.zip", None): "archive is not a complete ZIP file",
                       ("page.zip", None): "archive is not a complete ZIP file"}
    assert {r.member: r.body for r in entries if not r.body and not r.reason} == {
        "late/": "", "b.txt": ""}
    later = file_rows(spark, {"good.zip": drop["good.zip"], "new.zip": zipped({"n.json": "{}"})})
    assert stage_archives(spark, later, root).count() == len(entries) + 1


def test_load_from_archives_counts_what_each_gave(spark, tmp_path):
    root = str(tmp_path / "loaded")
    report = {r.archive: r for r in load.zip_archive_load(
        spark, file_rows(spark, invented_drop()), root).collect()}
    tables = load.build_tables(golden_members(spark))
    assert tuple(report["good.zip"])[1:] == (
        True, len(GOLDEN) + 2, 1, tables.matches.count(), tables.innings.count(),
        tables.deliveries.count())
    assert tuple(report["damaged.zip"])[1:] == (True, 2, 1, 0, 0, 0)
    assert tuple(report["cut.zip"])[1:] == tuple(report["page.zip"])[1:] == (False, 0, 0, 0, 0, 0)
    assert tuple(report["bare.zip"])[1:] == (True, 0, 0, 0, 0, 0)


@pytest.mark.parametrize("method", [zipfile.ZIP_STORED, zipfile.ZIP_DEFLATED, zipfile.ZIP_BZIP2,
                                    zipfile.ZIP_LZMA])
def test_damaged_entries_of_every_method_are_set_aside(spark, method):
    """The damage is made up: bytes in the middle of one entry's data are overwritten."""
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", method) as archive:
        archive.writestr("bad.json", " ".join(str(i * i) for i in range(3000)))
        archive.writestr("good.json", "{}")
        size = archive.getinfo("bad.json").compress_size
    content = bytearray(out.getvalue())
    for start in (40, 60, size // 2):
        content[start:start + 20] = b"\xa7" * 20
    files = spark.createDataFrame([("a.zip", dt.datetime(2024, 1, 1), bytes(content))],
                                  "path string, modificationTime timestamp, content binary")
    found = {r.member: r.reason for r in archive_entries(files).collect()}
    assert found == {"good.json": None, "bad.json": "entry is damaged"}
