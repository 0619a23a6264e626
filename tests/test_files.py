"""Reading text files and writing key/value text output."""

from __future__ import annotations

import gzip
import os

import pytest

from textcalc.plans import file_jobs
from textcalc.sources import files, sinks


def put(folder, name, data: bytes):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)
    return path


def test_read_lines_line_ends_and_byte_order_mark(spark, scratch):
    put(scratch, "c/a.txt", b"\xef\xbb\xbfx\r\ny\rz\n\nw")
    assert [r.line for r in files.read_lines(spark, scratch).collect()] == ["x", "y", "z", "", "w"]


def test_invalid_bytes_become_replacement_characters(spark, scratch):
    put(scratch, "c/bad.txt", b"\xff\n\xfe\n")
    assert [r.line for r in files.read_lines(spark, scratch).collect()] == ["�", "�"]
    report = file_jobs.decode_report(spark, scratch).collect()
    assert [(r.doc_id.endswith("/c/bad.txt"), r.bad_bytes) for r in report] == [(True, 2)]


def test_read_corpus_skips_hidden_files_and_keeps_plain_names(spark, scratch):
    put(scratch, "c/a b+c%20é.txt", b"one\n")
    put(scratch, "c/_skip", b"hidden\n")
    put(scratch, "c/.skip", b"hidden\n")
    put(scratch, "d/z.txt.gz", gzip.compress(b"\xef\xbb\xbfzipped\n"))
    got = sorted((r.doc_id, r.line) for r in files.read_corpus(spark, scratch).collect())
    assert got == [(os.path.join(scratch, "c/a b+c%20é.txt"), "one"), (os.path.join(scratch, "d/z.txt.gz"), "zipped")]


def test_numbered_lines_and_line_counts(spark, scratch):
    put(scratch, "c/a.txt", b"a b\n\nc\n")
    put(scratch, "c/empty.txt", b"")
    got = sorted((r.doc_id.rsplit("/", 1)[-1], r.line_no, r.line) for r in files.read_numbered_lines(spark, scratch).collect())
    assert got == [("a.txt", 1, "a b"), ("a.txt", 2, ""), ("a.txt", 3, "c")]
    counts = sorted((r.doc_id.rsplit("/", 1)[-1], r.lines, r.tokens) for r in file_jobs.file_line_counts(spark, scratch).collect())
    assert counts == [("a.txt", 3, 3), ("empty.txt", 0, 0)]


def test_numbered_lines_over_many_blocks(spark, scratch):
    body = "".join(f"line {i}\n" for i in range(20000)).encode()
    put(scratch, "big.txt", body)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        got = files.read_numbered_lines(spark, scratch).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted((r.line_no, r.line) for r in got) == [(i + 1, f"line {i}") for i in range(20000)]


def test_write_pairs_unquoted_and_refuses_existing_folder(spark, scratch):
    out = os.path.join(scratch, "out")
    df = spark.createDataFrame([('"k', 1)], "word string, n long")
    sinks.write_pairs(df, "word", "n", out)
    assert [r.value for r in spark.read.text(out).collect()] == ['"k\t1']
    before = sorted(os.listdir(out))
    with pytest.raises(Exception):
        sinks.write_pairs(df, "word", "n", out)
    assert sorted(os.listdir(out)) == before


def test_replace_keeps_only_new_lines(spark, scratch):
    out = os.path.join(scratch, "out")
    old = spark.createDataFrame([("old", 1)], "word string, n long")
    sinks.write_pairs(old, "word", "n", out)
    put(out, "part-99999-half-written.txt", b"stale\t9\n")
    new = spark.createDataFrame([("new", 2)], "word string, n long")
    sinks.write_pairs(new, "word", "n", out, replace=True)
    assert [r.value for r in spark.read.text(out).collect()] == ["new\t2"]
    (aside,) = (name for name in os.listdir(scratch) if name != "out")
    assert aside.startswith("_replaced-") and aside.endswith("-out")
    assert sorted(r.value for r in spark.read.text(os.path.join(scratch, aside)).collect()) == ["old\t1", "stale\t9"]
    assert [r.line for r in files.read_lines(spark, scratch).collect()] == ["new\t2"]


def test_sorted_pairs_read_in_byte_order(spark, scratch):
    out = os.path.join(scratch, "sorted")
    words = ["é", "b", "1", "a", "Z", "ab", "中", "a b"] + [f"w{i:04d}" for i in range(500)]
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long").repartition(7)
    sinks.write_sorted_pairs(df, "word", "n", out)
    got = [r.line.split("\t")[0] for r in sinks.read_lines_in_file_order(spark, out).orderBy("pos").collect()]
    assert got == sorted(words, key=lambda w: w.encode())


def test_file_jobs_end_to_end(spark, scratch):
    src = os.path.join(scratch, "in")
    put(src, "c/a.txt", b"Oak oak\n12:30\n")
    put(src, "c/b.txt", b"oak\n")
    wc = {r.word: r.n for r in file_jobs.word_count_files(spark, src, os.path.join(scratch, "wc")).collect()}
    assert wc == {"oak": 3, "12:30": 1}
    idx = dict(tuple(r) for r in file_jobs.inverted_index_files(spark, src, os.path.join(scratch, "ix")).collect())
    a, b = os.path.join(src, "c/a.txt"), os.path.join(src, "c/b.txt")
    assert idx == {"Oak": f"{a}:1;", "oak": f"{a}:1;{b}:1;", "12:30": f"{a}:1;"}
    with pytest.raises(FileExistsError):
        file_jobs.word_count_files(spark, src, os.path.join(scratch, "wc"))


def test_number_file_jobs(spark, scratch):
    src = os.path.join(scratch, "nums")
    put(src, "b/n1.txt", b"3 +12 007\r\n-5\n\n")
    put(src, "b/n2.gz", gzip.compress(b"9 09 -0\n"))
    out = os.path.join(scratch, "max")
    assert [tuple(r) for r in file_jobs.max_number_files(spark, src, out).collect()] == [("max", 12)]
    assert [r.value for r in spark.read.text(out).collect()] == ["max\t12"]
    ranks = [tuple(r) for r in file_jobs.sort_numbers_files(spark, src, os.path.join(scratch, "sort")).collect()]
    assert sorted(ranks) == [(1, -5), (2, 0), (3, 3), (4, 7), (5, 9), (6, 12)]


def test_malformed_number_file_writes_nothing(spark, scratch):
    src = os.path.join(scratch, "nums")
    put(src, "b/n1.txt", b"1 2\n3 1.5\n")
    out = os.path.join(scratch, "max")
    with pytest.raises(file_jobs.MalformedIntegerError):
        file_jobs.max_number_files(spark, src, out)
    assert not os.path.exists(out)


def test_load_corpus_table_twice_keeps_each_line_once(spark, scratch):
    src = os.path.join(scratch, "in")
    put(src, "c/a.txt", b"x\ny\n")
    table = os.path.join(scratch, "table")
    file_jobs.load_corpus_table(spark, src, table)
    put(src, "c/b.txt", b"z\n")
    got = file_jobs.load_corpus_table(spark, src, table).collect()
    assert sorted((r.doc_id.rsplit("/", 1)[-1], r.line_no, r.line) for r in got) == [
        ("a.txt", 1, "x"), ("a.txt", 2, "y"), ("b.txt", 1, "z")]


def test_cli_usage_error_exits_with_status_2():
    import subprocess
    import sys

    for argv in (["word-count", "only-one"], ["word-count", "a", "b", "c"], ["no-such-job", "a", "b"]):
        repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
        done = subprocess.run([sys.executable, "-m", "textcalc.cli", *argv], capture_output=True, cwd=repo)
        assert done.returncode == 2


def test_cli_reports_failure(spark, scratch):
    from textcalc import cli

    src = os.path.join(scratch, "nums")
    put(src, "n.txt", b"1 x\n")
    status = cli.main(["max-number", src, os.path.join(scratch, "out")])
    assert status == 1


def test_cli_runs_a_job(spark, scratch):
    from textcalc import cli

    src = os.path.join(scratch, "in")
    put(src, "c/a.txt", b"Oak oak\n")
    out = os.path.join(scratch, "out")
    assert cli.main(["word-count", src, out]) == 0
    assert sorted(r.value for r in spark.read.text(out).collect()) == ["oak\t2"]
    assert cli.main(["word-count", src, out]) == 1


def test_glob_input_and_invalid_bytes_in_gzip(spark, scratch):
    # Deliberately corrupted bytes, made up for the test.
    put(scratch, "c/a.txt", b"keep this\n")
    put(scratch, "c/b.log", b"not matched\n")
    put(scratch, "d/z.txt.gz", gzip.compress(b"\xef\xbb\xbfok \xff\xfe\n"))
    lines = sorted(r.line for r in files.read_lines(spark, os.path.join(scratch, "*", "*.txt*")).collect())
    assert lines == ["keep this", "ok ��"]
    report = {r.doc_id.rsplit("/", 1)[-1]: r.bad_bytes for r in file_jobs.decode_report(spark, scratch).collect()}
    assert report == {"z.txt.gz": 2}


def test_names_that_look_like_partitions_are_skipped_too(spark, scratch):
    for name in ("a.txt", "_a=b.txt", "_metadata.txt", ".c=d.txt"):
        with open(f"{scratch}/{name}", "w") as f:
            f.write(name)
    assert [r.line for r in file_jobs.read_lines(spark, scratch).collect()] == ["a.txt"]
    assert file_jobs.file_line_counts(spark, scratch).count() == 1


def test_number_jobs_replace_results_but_never_their_input(spark, scratch):
    numbers, out = f"{scratch}/in", f"{scratch}/out"
    os.mkdir(numbers)
    for content, most in (("7 8", 8), ("3 4", 4)):
        with open(f"{numbers}/a.txt", "w") as f:
            f.write(content)
        assert file_jobs.max_number_files(spark, numbers, out, replace=True).first().max_value == most
    for inside in (scratch, numbers, f"{numbers}/out"):
        with pytest.raises(ValueError, match="overlap"):
            file_jobs.sort_numbers_files(spark, numbers, inside, replace=True)


def indexed(df):
    return {(r.term, r.doc_id.rsplit("/", 1)[-1]): r.tf for r in df.collect()}


def test_refreshed_index_equals_a_new_one(spark, scratch):
    folder, table = f"{scratch}/in", f"{scratch}/index"
    os.makedirs(folder)
    texts = {"same [1].txt": "a b a", "changed.txt": "old b", "removed.txt": "gone", "emptied.txt": "was here", "_hidden": "no"}
    for name, text in texts.items():
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    first = indexed(file_jobs.refresh_index(spark, folder, table))
    assert first[("a", "same [1].txt")] == 2 and ("no", "_hidden") not in first
    for name, text in {"changed.txt": "new b b", "added.txt": "a", "emptied.txt": ""}.items():
        with open(f"{folder}/{name}", "w") as f:
            f.write(text)
    os.remove(f"{folder}/removed.txt")
    refreshed = indexed(file_jobs.refresh_index(spark, folder, table, compact_every=1))
    assert refreshed == {("a", "same [1].txt"): 2, ("b", "same [1].txt"): 1, ("new", "changed.txt"): 1, ("b", "changed.txt"): 2, ("a", "added.txt"): 1}
    stored = sorted(os.listdir(table))
    assert indexed(file_jobs.refresh_index(spark, folder, table)) == refreshed
    assert sorted(os.listdir(table)) == stored


def test_an_emptied_file_loses_its_lines(spark, scratch):
    folder, table = f"{scratch}/in", f"{scratch}/lines"
    os.makedirs(folder)
    for name in ("a.txt", "b.txt"):
        with open(f"{folder}/{name}", "w") as f:
            f.write("one\ntwo\n")
    assert file_jobs.load_corpus_table(spark, folder, table).count() == 4
    open(f"{folder}/a.txt", "w").close()
    rows = file_jobs.load_corpus_table(spark, folder, table, compact_every=1).collect()
    assert sorted((r.doc_id.rsplit("/", 1)[-1], r.line_no, r.line) for r in rows) == [("b.txt", 1, "one"), ("b.txt", 2, "two")]
