"""PAF hit text: parsing aligner output lines and rendering hits.

A PAF line has twelve tab-separated fields (query name, length, start, end,
strand, target name, length, start, end, matches, block length, mapping
quality) followed by optional ``xx:T:value`` tags. The tags ``tp:A``
(primary ``P`` or secondary ``S``), ``cm:i`` (anchors), ``s1:i`` (chain
score) and ``s2:i`` (best secondary score) become typed columns; every other
tag is kept, in order, in ``tags``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kmerflow.functions.text import strip_cr

INT_FIELDS = (2, 3, 4, 7, 8, 9, 10, 11, 12)
_INT_RE = r"^[+-]?[0-9]+$"
SPECIAL_TAGS = (("tp:A:", "is_primary"), ("cm:i:", "n_anchors"), ("s1:i:", "score"),
                ("s2:i:", "second_score"))

HIT_FIELDS = ["query_name", "query_len", "query_start", "query_end", "strand", "target_name",
              "target_len", "target_start", "target_end", "n_match", "block_len", "mapq",
              "is_primary", "n_anchors", "score", "second_score", "tags"]


def _field(i: int) -> Column:
    return F.get(F.col("_f"), i - 1)


def _starts_with(prefix: str):
    return lambda t: t.startswith(prefix)


def _int_ok(c: Column, typ: str) -> Column:
    return c.rlike(_INT_RE) & c.try_cast(typ).isNotNull()


def parse_paf(df: DataFrame, line_col: str = "line", key_cols: list[str] | None = None):
    """Type PAF lines. Returns ``(hits, bad)``.

    Empty lines (after removing one trailing carriage return) are skipped.
    ``bad`` holds the key columns, the line and a reason: ``too_few_fields``
    or ``bad_number``.
    """
    keys = list(key_cols or [])
    text = strip_cr(F.col(line_col))
    d = (df.select(*keys, text.alias("_line"))
         .filter(F.col("_line") != "")
         .withColumn("_f", F.split("_line", "\t", -1)))
    n = F.size("_f")
    ints_ok = F.lit(True)
    for i in INT_FIELDS:
        ints_ok = ints_ok & _int_ok(_field(i), "int" if i == 12 else "bigint")
    reason = F.when(n < 12, F.lit("too_few_fields")).when(~ints_ok, F.lit("bad_number"))
    d = d.withColumn("_reason", reason)
    bad = d.filter(F.col("_reason").isNotNull()).select(
        *keys, F.col("_line").alias("line"), F.col("_reason").alias("reason"))
    good = d.filter(F.col("_reason").isNull()).withColumn(
        "_t", F.when(n > 12, F.slice("_f", 13, F.greatest(n - 12, F.lit(1))))
        .otherwise(F.array().cast("array<string>")))
    pos = {name: F.array_position(F.transform("_t", _starts_with(prefix)), True)
           for prefix, name in SPECIAL_TAGS}

    def tag_value(name: str) -> Column:
        return F.when(pos[name] > 0, F.substring(F.get(F.col("_t"), pos[name] - 1), 6, 1 << 30))

    tp = tag_value("is_primary")
    special = F.array(*[pos[name] for _, name in SPECIAL_TAGS])
    hits = good.select(
        *keys,
        _field(1).alias("query_name"),
        _field(2).cast("bigint").alias("query_len"),
        _field(3).cast("bigint").alias("query_start"),
        _field(4).cast("bigint").alias("query_end"),
        _field(5).alias("strand"),
        _field(6).alias("target_name"),
        _field(7).cast("bigint").alias("target_len"),
        _field(8).cast("bigint").alias("target_start"),
        _field(9).cast("bigint").alias("target_end"),
        _field(10).cast("bigint").alias("n_match"),
        _field(11).cast("bigint").alias("block_len"),
        _field(12).cast("int").alias("mapq"),
        F.when(tp == "P", F.lit(True)).when(tp == "S", F.lit(False)).alias("is_primary"),
        tag_value("n_anchors").try_cast("int").alias("n_anchors"),
        tag_value("score").try_cast("bigint").alias("score"),
        tag_value("second_score").try_cast("bigint").alias("second_score"),
        F.filter("_t", lambda t, i: ~F.array_contains(special, (i + 1).cast("int"))).alias("tags"),
    )
    return hits, bad


def paf_line(hits: DataFrame) -> Column:
    """The PAF text of a hit: twelve fields, then tp/cm/s1/s2 when not null,
    then any other tags in order."""
    base = [F.col(c).cast("string") for c in HIT_FIELDS[:12]]
    tp = F.when(F.col("is_primary"), F.lit("tp:A:P")).when(~F.col("is_primary"), F.lit("tp:A:S"))
    opt = [tp,
           F.concat(F.lit("cm:i:"), F.col("n_anchors").cast("string")),
           F.concat(F.lit("s1:i:"), F.col("score").cast("string")),
           F.concat(F.lit("s2:i:"), F.col("second_score").cast("string"))]
    parts = F.concat(F.array(*base), F.filter(F.array(*opt), lambda x: x.isNotNull()))
    if "tags" in hits.columns:
        parts = F.concat(parts, F.coalesce(F.col("tags"), F.array().cast("array<string>")))
    return F.array_join(parts, "\t")
