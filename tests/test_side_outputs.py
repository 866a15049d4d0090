"""Outputs written beside a job's result, and replaced units without hits."""

import glob
import os

from pyspark.sql import functions as F

from kmerflow.operators.components import connected_components
from kmerflow.plans import farm, records


def test_long_paths_are_one_component(spark):
    n = 400
    edges = spark.range(n).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    got = connected_components(edges.unionByName(spark.createDataFrame([(900, 901)], "src long, dst long")))
    assert {r.tid: r.component for r in got.collect()} == {**{i: 0 for i in range(n + 1)}, 900: 900, 901: 900}


def test_merge_drops_hits_of_an_attempt_without_output(spark, tmp_out):
    # One made-up aligner line, and a later successful attempt that found nothing.
    line = "r1\t100\t0\t90\t+\tc1\t1000\t5\t95\t80\t90\t60\ttp:A:P"
    output = spark.createDataFrame([(1, 0, 0, 1, 0, line)], "run_id long, shard_id int, chunk_id int, attempt int, line_no long, line string")
    runs = spark.createDataFrame([(1, 1, 0, 0, 1, 0), (2, 1, 0, 0, 2, 0)], "log_id long, run_id long, shard_id int, chunk_id int, attempt int, exit_code int")
    assert farm.write_ingest(spark, output, runs.filter("log_id = 1"), tmp_out).count() == 1
    assert farm.merge_unit_hits(spark, output, runs, tmp_out).count() == 0
    assert farm.merge_unit_hits(spark, output, runs, tmp_out).count() == 0


def test_bad_rows_are_written_beside_the_result(spark, data_dir, tmp_out):
    tables = f"{data_dir}/sf0.001"
    records.read_sequences(spark, tables, f"{tmp_out}/a")
    records.validate_records(spark, tables, dest=f"{tmp_out}/b")
    farm.read_paf(spark, tables, f"{tmp_out}/c")
    for path, rows in ((f"{tmp_out}/a/rejected_files", records.rejected_files(spark, tables)),
                       (f"{tmp_out}/b/quarantine", records.quarantine(spark, tables)),
                       (f"{tmp_out}/c/bad_lines", farm.bad_paf_lines(spark, tables))):
        assert spark.read.parquet(path).count() == rows.count() > 0


def test_part_files_hold_whole_records(spark, data_dir, tmp_out):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        records.write_sequences(spark, f"{data_dir}/sf0.001", dest=f"{tmp_out}/out")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = glob.glob(f"{tmp_out}/out/*/*/part-*")
    assert parts
    for part in parts:
        with open(part, encoding="utf-8") as f:
            lines = f.read().splitlines()
        fastq = lines[0].startswith("@")
        assert len(lines) % (4 if fastq else 2) == 0 and os.path.getsize(part)
        assert all(x.startswith("@" if fastq else ">") for x in lines[::4 if fastq else 2])
