"""FASTA and FASTQ records from numbered text lines.

Input is a *lines* table ``(file string, line_no long, line string)`` with one
row per text line; rows equal in ``(file, line_no)`` are copies and count
once. Physical row order carries no meaning, so every step keys on
``line_no``.

Records come out as a *records* table keyed by ``(file, first_line)``:
``name, description, seq, quality, error`` plus ``record_bytes`` (raw octets
of the record's lines, one newline each) and ``raw_lines`` (its lines in
order, carriage returns kept). Unused columns are pruned by Catalyst, so the
extra ones cost nothing unless a job reads them.

FASTQ records are four consecutive lines, so one grouping by
``(file, line_no div 4)`` assembles, de-duplicates and parses them. FASTA
records start at header lines; finding each line's header is a segmented
running maximum, computed within fixed blocks of lines plus a carry from
earlier blocks, so no task ever holds a whole file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kmerflow.functions.text import file_format, header_description, header_name, strip_cr

LINE_BLOCK = 1 << 14

RECORD_COLUMNS = ["file", "first_line", "name", "description", "seq", "quality", "error"]


def assemble_records(lines: DataFrame, n: int = 4) -> DataFrame:
    """Group lines into ``n``-slot records by ``line_no div n``, raw text kept."""
    slot = F.col("line_no") % n
    return (lines.groupBy("file", F.expr(f"line_no div {n}").alias("record_no"))
            .agg(*[F.max(F.when(slot == i, F.col("line"))).alias(f"line_{i}") for i in range(n)]))


def _header_fields(header: Column, marker: str):
    good = header.startswith(marker)
    rest = header.substr(F.lit(2), F.length(header))
    return good, F.when(good, header_name(rest)), F.when(good, header_description(rest))


def fastq_records(lines: DataFrame) -> DataFrame:
    """Parse four-line FASTQ records, flagging malformed ones in ``error``."""
    rec = assemble_records(lines, 4)
    raw = [F.col(f"line_{i}") for i in range(4)]
    h, s, sep, q = (strip_cr(c) for c in raw)
    good, name, desc = _header_fields(h, "@")
    error = (F.when(h.isNull() | s.isNull() | sep.isNull() | q.isNull(), F.lit("missing_line"))
             .when(~good, F.lit("bad_header"))
             .when(~sep.startswith("+"), F.lit("bad_separator"))
             .when(F.length(q) != F.length(s), F.lit("length_mismatch")))
    nbytes = sum(F.coalesce(F.octet_length(c) + 1, F.lit(0)) for c in raw)
    return rec.select(
        "file",
        (F.col("record_no") * 4).alias("first_line"),
        name.alias("name"), desc.alias("description"),
        s.alias("seq"), q.alias("quality"), error.alias("error"),
        nbytes.cast("long").alias("record_bytes"),
        F.filter(F.array(*raw), lambda x: x.isNotNull()).alias("raw_lines"),
    )


def record_starts(lines: DataFrame, is_start: Column) -> DataFrame:
    """Attach ``rec_start``: the largest line_no at or before each line where
    ``is_start`` holds, within its file (-1 before the first one).

    Copies of a line are dropped on the way.
    """
    blk = F.expr(f"line_no div {LINE_BLOCK}")
    tagged = lines.withColumn("_blk", blk).withColumn("_start", is_start)
    w = Window.partitionBy("file", "_blk").orderBy("line_no")
    local = (tagged
             .withColumn("_prev", F.lag("line_no").over(w))
             .withColumn("_loc", F.max(F.when(F.col("_start"), F.col("line_no")))
                         .over(w.rowsBetween(Window.unboundedPreceding, 0)))
             .filter(F.col("_prev").isNull() | (F.col("_prev") != F.col("line_no"))))
    blocks = (tagged.groupBy("file", "_blk")
              .agg(F.max(F.when(F.col("_start"), F.col("line_no"))).alias("_bmax")))
    wb = Window.partitionBy("file").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = blocks.select("file", "_blk", F.max("_bmax").over(wb).alias("_carry"))
    return (local.join(carry, ["file", "_blk"], "left")
            .withColumn("rec_start", F.coalesce("_loc", "_carry", F.lit(-1)).cast("long"))
            .drop("_blk", "_start", "_prev", "_loc", "_carry"))


def fasta_records(lines: DataFrame) -> DataFrame:
    """Parse FASTA records; sequence lines may wrap and blank lines are skipped.

    Lines before a file's first header form one ``bad_header`` record; a
    header with no non-empty line after it is ``missing_line``.
    """
    marked = record_starts(lines.select("file", "line_no", "line"),
                           F.col("line").startswith(">"))
    grouped = marked.groupBy("file", "rec_start").agg(
        F.min("line_no").alias("first_line"),
        F.max(F.when(F.col("line_no") == F.col("rec_start"), F.col("line"))).alias("_hdr"),
        F.sort_array(F.collect_list(F.struct("line_no", "line"))).alias("_parts"),
        F.sum(F.octet_length("line") + 1).cast("long").alias("record_bytes"),
    )
    body = F.transform(
        F.filter("_parts", lambda p: (p["line_no"] != F.col("rec_start")) & (strip_cr(p["line"]) != "")),
        lambda p: strip_cr(p["line"]))
    h = strip_cr(F.col("_hdr"))
    good, name, desc = _header_fields(h, ">")
    orphan = F.col("rec_start") < 0
    seq = F.when(~orphan & (F.size(body) > 0), F.array_join(body, ""))
    return grouped.select(
        "file", "first_line",
        F.when(~orphan, name).alias("name"),
        F.when(~orphan, desc).alias("description"),
        seq.alias("seq"),
        F.lit(None).cast("string").alias("quality"),
        F.when(orphan, F.lit("bad_header")).when(seq.isNull(), F.lit("missing_line")).alias("error"),
        "record_bytes",
        F.transform("_parts", lambda p: p["line"]).alias("raw_lines"),
    )


def read_sequences(lines: DataFrame):
    """Records of every accepted file, parsed by its suffix.

    Returns ``(records, rejected)``: records carry a ``format`` column;
    rejected lists each file with an unknown suffix once, with its reason.
    """
    fmt = file_format(F.col("file"))
    fa = fasta_records(lines.filter(fmt == "fasta")).withColumn("format", F.lit("fasta"))
    fq = fastq_records(lines.filter(fmt == "fastq")).withColumn("format", F.lit("fastq"))
    records = fa.unionByName(fq)
    rejected = (lines.select("file").filter(fmt.isNull()).distinct()
                .withColumn("reason", F.lit("unknown_suffix")))
    return records, rejected


def fasta_lines(lines: DataFrame) -> DataFrame:
    """Lines of files whose suffix marks them as FASTA."""
    return lines.filter(file_format(F.col("file")) == "fasta")


def fastq_lines(lines: DataFrame) -> DataFrame:
    """Lines of files read as FASTQ (``.fastq``, ``.fq``, other ``.gz``)."""
    return lines.filter(file_format(F.col("file")) == "fastq")


def validate_records(records: DataFrame, mode: str = "drop"):
    """Split records into clean ones and a quarantine of bad ones.

    ``drop`` returns ``(clean, quarantine)`` where clean rows have no error
    column; ``permissive`` returns every record with its error and the same
    quarantine; ``fail`` raises on the bad record with the smallest
    ``(file, first_line)`` and otherwise behaves like ``drop``.
    """
    quarantine = (records.filter(F.col("error").isNotNull())
                  .select("file", "first_line", "format", "error", "raw_lines"))
    if mode == "permissive":
        return records, quarantine
    if mode not in ("drop", "fail"):
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "fail":
        first = quarantine.orderBy("file", "first_line").select("file", "first_line", "error").take(1)
        if first:
            r = first[0]
            raise ValueError(f"bad record {r['file']}:{r['first_line']}: {r['error']}")
    clean = records.filter(F.col("error").isNull()).drop("error")
    return clean, quarantine


def flatten_records(clean: DataFrame) -> DataFrame:
    """One space-joined text record per clean record, marker included."""
    record = F.when(F.col("format") == "fastq",
                    F.concat(F.lit("@"), "name", F.lit(" "), "seq", F.lit(" "), "quality")
                    ).otherwise(F.concat(F.lit(">"), "name", F.lit(" "), "seq"))
    return clean.select("file", "first_line", record.alias("record"))
