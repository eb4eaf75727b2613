"""Readers over real folders of files: globbing, base names, listings, delimited logs."""

import os
import tempfile

from logtrial.operators import logs
from logtrial.sources import files


def make_folder():
    d = tempfile.mkdtemp(prefix="files-test-")
    # Made-up log lines for the test.
    content = {
        "a.txt": "web view 44.1.2.3\tu1 2024-01-01 10:00:00\n\nsecond 10.0.0.1\n",
        "b c.txt": 'api "bulk load" 8.8.8.8\tu2 2024-01-01 10:00:01 x\n',
        "d+e.txt": "x 1.2.3.4\n",
        "f.log": "y 5.6.7.8\n",
        "g.txt.1": "z 9.9.9.9\n",
        "_hidden.txt": "h 7.7.7.7\n",
    }
    for name, text in content.items():
        with open(os.path.join(d, name), "w") as fh:
            fh.write(text)
    return d, content


def test_glob_reads_only_visible_txt(spark):
    d, _ = make_folder()
    got = sorted(r.line for r in files.read_text_glob(spark, d).collect())
    assert got == sorted(["web view 44.1.2.3\tu1 2024-01-01 10:00:00", "", "second 10.0.0.1",
                          'api "bulk load" 8.8.8.8\tu2 2024-01-01 10:00:01 x', "x 1.2.3.4"])


def test_base_names_are_decoded(spark):
    d, _ = make_folder()
    names = {r.source for r in files.read_text_with_source(spark, d).collect()}
    assert names == {"a.txt", "b c.txt", "d+e.txt", "f.log", "g.txt.1"}


def test_listing_sees_every_entry(spark):
    d, content = make_folder()
    listed = {os.path.basename(r.path): r.length for r in files.list_files(spark, d).collect()}
    visible = {k: len(v.encode()) for k, v in content.items() if not k.startswith("_")}
    assert {k: v for k, v in listed.items() if k in visible} == visible


def test_delimited_reader_and_counts_from_files(spark):
    d, _ = make_folder()
    fields = files.read_delimited_log(spark, d)
    rows = sorted((r._c0, r._c1, r._c2) for r in fields.collect())
    assert ("api", "bulk load", "8.8.8.8\tu2") in rows
    lines = files.read_text_with_source(spark, d)
    counts = {r.word: r["count"] for r in logs.count_ip_hits(logs.txt_files(lines)).collect()}
    assert counts == {"44.1.2.3": 1, "10.0.0.1": 1, "8.8.8.8": 1, "1.2.3.4": 1}
