"""Farm ingestion: one attempt per unit, and merges that converge to it."""

import datetime
import os
import random
import sys

from kmerflow.config import table
from kmerflow.operators import farm
from kmerflow.plans.farm import ingest_aligner_output, upsert_unit_hits

COLS = ["run_id", "shard_id", "chunk_id", "attempt", "line_no", "query_name", "score"]


def _rows(df):
    return sorted(tuple(r[c] for c in COLS) for r in df.collect())


def test_upsert_converges_to_ingest_for_any_cut(spark, data_dir, tmp_out):
    d = os.path.join(data_dir, "sf0.001")
    want = _rows(ingest_aligner_output(spark, d, dest=os.path.join(tmp_out, "full")))
    runs = table(spark, d, "unit_runs")
    lo, hi = runs.agg({"logged_at": "min"}).first()[0], runs.agg({"logged_at": "max"}).first()[0]
    for i, cut in enumerate([lo - datetime.timedelta(days=1), lo + (hi - lo) / 3, hi]):
        got = upsert_unit_hits(spark, d, cut=cut, dest=os.path.join(tmp_out, f"cut{i}"))
        assert _rows(got) == want


def test_chosen_attempt_is_largest_success(spark):
    runs = spark.createDataFrame(
        [(1, 1, 0, 0, 1, 0), (2, 1, 0, 0, 2, 0), (3, 1, 0, 0, 3, 137), (4, 1, 0, 1, 1, None)],
        "log_id long, run_id long, shard_id int, chunk_id int, attempt int, exit_code int")
    got = sorted(tuple(r) for r in farm.chosen_attempts(runs).collect())
    assert got == [(1, 0, 0, 2)]
