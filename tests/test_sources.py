"""File readers: listening-export CSV, JSON-lines archives and tombstone arrays, on files the test writes.

Every row here is made up for the test, including the deliberately broken lines.
"""

from __future__ import annotations

import json
import os
import tempfile

from replyscope.sources.archive import archive_ingest, read_archive_lines, read_tombstone_file
from replyscope.sources.export import message_id_from_url, read_listening_csv


def _write(folder, name, text, encoding="utf-8"):
    path = os.path.join(folder, name)
    with open(path, "w", encoding=encoding, newline="") as f:
        f.write(text)
    return path


def test_listening_csv_keeps_file_and_row_order(spark):
    folder = tempfile.mkdtemp(prefix="export-csv-")
    _write(folder, "a.csv",
           'ARTICLE_URL,AUTHOR,CONTENT\r\n'
           'http://x/BrandCare/status/11,BrandCare,"first line\r\nsecond line"\r\n'
           'http://x/cust/status/12,Zoë,"quoted ""word"", comma"\r\n'
           'http://x/cust/status/abc,cust,bad tail\r\n')
    _write(folder, "b.csv", "ARTICLE_URL,AUTHOR,CONTENT\nhttp://x/cust/status/21,cust,later file\n")
    rows = read_listening_csv(spark, folder).orderBy("row_no").select(
        "row_no", message_id_from_url("article_url").alias("id"), "author", "content"
    ).collect()
    assert [r["id"] for r in rows] == [11, 12, None, 21]
    # A quoted field keeps its line break; the parser writes it as "\n".
    assert rows[0]["content"] == "first line\nsecond line"
    assert rows[1]["author"] == "Zoë"
    assert rows[1]["content"] == 'quoted "word", comma'
    assert len({r["row_no"] for r in rows}) == 4


def test_listening_csv_reads_a_declared_encoding(spark):
    folder = tempfile.mkdtemp(prefix="export-latin1-")
    _write(folder, "a.csv", "ARTICLE_URL,AUTHOR,CONTENT\nhttp://x/c/status/5,Renée,café crème\n", encoding="iso-8859-1")
    row = read_listening_csv(spark, folder, encoding="ISO-8859-1").first()
    assert (row["author"], row["content"]) == ("Renée", "café crème")


def test_tombstone_arrays_skip_broken_files(spark):
    folder = tempfile.mkdtemp(prefix="tombstones-")
    _write(folder, "a.json", "[1, 2,\n 9223372036854775807]")
    _write(folder, "b.json", "[3]")
    _write(folder, "c.json", "[4, oops")
    got = sorted(r["id"] for r in read_tombstone_file(spark, folder).collect())
    assert got == [1, 2, 3, 9223372036854775807]


def test_archive_lines_parse_last_copy_wins_and_quarantine(spark):
    folder = tempfile.mkdtemp(prefix="archive-")
    recs = [
        {"id": 7, "text": "old", "created_at": "Mon Jan 01 10:00:00 +0000 2024", "user": {"id": 1}},
        {"id": 8, "text": "other", "created_at": "Mon Jan 01 11:00:00 +0000 2024", "user": {"id": 2},
         "in_reply_to_status_id": 7},
        {"id": 7, "text": "new", "created_at": "Mon Jan 01 10:00:00 +0000 2024", "user": {"id": 1}},
    ]
    lines = [json.dumps(r) for r in recs] + ["not json", "[1, 2]", json.dumps({"id": "x"})]
    _write(folder, "part-1.jsonl", "\n".join(lines) + "\n")
    messages, quarantine = archive_ingest(read_archive_lines(spark, folder))
    got = {r["id"]: r for r in messages.collect()}
    assert set(got) == {7, 8}
    assert got[7]["text"] == "new"
    assert got[8]["in_reply_to_status_id"] == 7
    assert str(got[8]["created_ts"]) == "2024-01-01 11:00:00"
    assert quarantine.count() == 3


def test_archive_lines_are_numbered_by_file_then_line(spark):
    folder = tempfile.mkdtemp(prefix="archives-")
    _write(folder, "a.jsonl", "".join(f"a{i}\n" for i in range(5)))
    _write(folder, "b.jsonl", "".join(f"b{i}\n" + "\n" * (i % 3) for i in range(3000)))
    _write(folder, "c.jsonl", "\n" * 500 + "c")
    want = [open(os.path.join(folder, f"{name}.jsonl")).read().splitlines() for name in "abc"]
    # Small pieces, so that one file is read by several tasks.
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        rows = read_archive_lines(spark, folder).orderBy("line_no").collect()
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert [r.line for r in rows] == [line for lines in want for line in lines]
    assert len({r.line_no for r in rows}) == len(rows)
