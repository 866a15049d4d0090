from pyspark.sql import functions as F

from conftest import lines_df
from kmerflow.sources import fastx


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_fasta_records_cases(spark):
    text = ">s1 d>e\nACGT\nAC\n>s2\nGG\n>s3\n>s4\nTTTT\n"
    recs = fastx.fasta_records(lines_df(spark, {"a.fa": text}))
    assert _rows(recs, ["first_line", "name", "description", "seq", "error"]) == [
        (0, "s1", "d>e", "ACGTAC", None), (3, "s2", None, "GG", None),
        (5, "s3", None, None, "missing_line"), (6, "s4", None, "TTTT", None)]


def test_fasta_crlf_preamble_blank_lines_and_repeats(spark):
    # Made-up file: a comment before the first header, CRLF endings, blank
    # lines inside a record, a repeated line row and no final newline.
    text = "# note\r\n>x one\r\nAC\r\n\r\nGT\r\n>x\r\nNNac"
    lines = lines_df(spark, {"b.fasta": text})
    lines = lines.unionByName(lines.filter(F.col("line_no") == 2))
    recs = fastx.fasta_records(lines)
    assert _rows(recs, ["first_line", "name", "description", "seq", "error", "record_bytes"]) == [
        (0, None, None, None, "bad_header", 8), (1, "x", "one", "ACGT", None, 18),
        (5, "x", None, "NNac", None, 9)]


def test_fastq_records_cases(spark):
    # Made-up reads covering each error kind, in order of precedence.
    text = "\n".join(["@r1 desc", "ACGT", "+", "IIII", "@r2", "GGCC", "+", "@III",
                      "r3", "ACGT", "+", "IIII", "", "ACGT", "+", "IIII",
                      "@r5", "ACGT", "x", "IIII", "@r6", "ACGT", "+", "II", "@r7", "ACGT"])
    recs = fastx.fastq_records(lines_df(spark, {"c.fastq": text}))
    assert _rows(recs, ["first_line", "name", "description", "seq", "quality", "error"]) == [
        (0, "r1", "desc", "ACGT", "IIII", None), (4, "r2", None, "GGCC", "@III", None),
        (8, None, None, "ACGT", "IIII", "bad_header"), (12, None, None, "ACGT", "IIII", "bad_header"),
        (16, "r5", None, "ACGT", "IIII", "bad_separator"), (20, "r6", None, "ACGT", "II", "length_mismatch"),
        (24, "r7", None, "ACGT", None, "missing_line")]


def test_tab_stays_in_name(spark):
    recs = fastx.fastq_records(lines_df(spark, {"t.fq": "@a\tb c\nAC\n+\nII"}))
    assert _rows(recs, ["name", "description"]) == [("a\tb", "c")]


def test_parsing_does_not_depend_on_partitioning(spark):
    text = "\n".join(f">r{i} x\n" + "ACGT" * (i % 5 + 1) for i in range(300))
    lines = lines_df(spark, {"p.fa": text})
    cols = ["file", "first_line", "name", "seq", "error"]
    base = _rows(fastx.fasta_records(lines), cols)
    assert _rows(fastx.fasta_records(lines.repartition(17)), cols) == base
    small = fastx.LINE_BLOCK
    try:
        fastx.LINE_BLOCK = 4
        assert _rows(fastx.fasta_records(lines.repartition(5)), cols) == base
    finally:
        fastx.LINE_BLOCK = small


def test_read_sequences_routes_by_suffix(spark):
    lines = lines_df(spark, {"a.FA.gz": ">a\nAC", "b.fq": "@b\nAC\n+\nII", "c.gz": "@c\nAC\n+\nII",
                             "sums.md5": "abc  a.fa"})
    recs, rejected = fastx.read_sequences(lines)
    assert _rows(recs, ["file", "format"]) == [("a.FA.gz", "fasta"), ("b.fq", "fastq"), ("c.gz", "fastq")]
    assert _rows(rejected, ["file", "reason"]) == [("sums.md5", "unknown_suffix")]


def test_validate_modes(spark):
    lines = lines_df(spark, {"v.fq": "@a\nAC\n+\nII\nb\nAC\n+\nII"})
    recs, _ = fastx.read_sequences(lines)
    clean, bad = fastx.validate_records(recs, "drop")
    assert clean.count() == 1 and "error" not in clean.columns
    assert _rows(bad, ["first_line", "error"]) == [(4, "bad_header")]
    assert bad.collect()[0]["raw_lines"] == ["b", "AC", "+", "II"]
    try:
        fastx.validate_records(recs, "fail")
        raise AssertionError("fail mode should raise")
    except ValueError as e:
        assert "v.fq:4" in str(e)


def test_sequence_stats_read_records_once(spark):
    from kmerflow.plans.records import sequence_stats_of
    # Made-up records: one is bad, one file has no clean record.
    rows = [("a", "ACGTNNacgg", None), ("a", "GG", None), ("a", "GGCC", None), ("a", None, "missing_line"), ("b", "A", "bad_header")]
    stats = sequence_stats_of(spark.createDataFrame(rows, "file string, seq string, error string"))
    assert sorted(map(tuple, stats.collect())) == [
        ("a", 4, 1, 3, 16, 2, 10, 16 / 3, 10, 11 / 14, 2 / 16), ("b", 1, 1, 0, 0, None, None, None, None, None, None)]
    assert stats._jdf.queryExecution().optimizedPlan().toString().count("LogicalRDD") == 1
