"""Anchor runs, linked blocks and read name collisions on small made-up rows and on the smallest tables."""

from kmerflow.operators import mapping as mp
from kmerflow.plans import mapping, records


def test_gap_runs_split_only_above_the_gap(spark):
    xs = [0, 0, 5000, 10001, 10002]
    rows = spark.createDataFrame([("q", 0, "t", 0, "+", x) for x in xs] + [("q", 0, "t", 0, "-", 7)],
                                 "query_file string, query_line long, target_file string, target_line long, strand string, x long")
    assert {tuple(r)[4:] for r in mp.gap_runs(rows).collect()} == {("+", 5, 2, 3), ("-", 1, 1, 1)}


def test_file_names_stay_out_of_the_shuffles_of_anchors(spark, data_dir):
    """Names are many times as long as the numbers that stand for them."""
    d = f"{data_dir}/sf0.001"
    for job in (mapping.chain_gap_splits, mapping.chain_anchors, mapping.select_primary):
        plan = job(spark, d)._jdf.queryExecution().executedPlan().toString()
        assert "hashpartitioning(query_no" in plan and "hashpartitioning(query_file" not in plan


def test_names_of_hits_do_not_need_the_text_of_reads(spark, data_dir):
    """The quality line tells whether a read is clean; only the search for seeds has to know that."""
    plan = mapping.map_sequences(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("% 4) = 3)") == 1


def test_blocks_are_linked_in_query_order(spark):
    blocks = [(0, "a", "+", 50), (10, "a", "+", 50), (20, "a", "+", 40), (30, "a", "-", 60), (40, "a", "-", 60),
              (50, "a", "-", 70), (60, "b", "-", 0)]
    rows = spark.createDataFrame([("q", 0, s, s + 9, t, 0, x, x + 9, d) for s, t, d, x in blocks],
                                 "query_file string, query_line long, query_start long, query_end long, target_file string, "
                                 "target_line long, target_start long, target_end long, strand string")
    got = [r.link for r in mp.linked_blocks(rows).orderBy("block_no").collect()]
    assert got == ["first", "colinear", "moved", "inverted", "colinear", "moved", "other_target"]


def test_name_collisions_keep_deliveries_and_null_groups_apart(spark):
    rows = spark.createDataFrame(
        [("first", "f", "r", None, "x"), ("later", "f", "r", None, "x"), ("first", "g", "r", None, "y"),
         ("first", "g", "r", None, "y"), ("first", "h", None, None, "x")],
        "delivery string, file string, run_name string, sample string, name string")
    got = {tuple(r)[:6] + (tuple(r.shared_files),) for r in records.name_collisions(rows).collect()}
    assert got == {("r", None, 3, 4, 2, 1, ("f",)), (None, None, 1, 1, 0, 0, ())}


def test_jobs_over_the_smallest_tables(spark, data_dir, tmp_out):
    d = f"{data_dir}/sf0.001"
    splits = mapping.chain_gap_splits(spark, d).selectExpr("sum(n_anchors)", "min(n_runs)").first()
    assert splits[0] == mapping.seed_anchors(spark, d).count() and splits[1] == 1
    assert records.read_name_collisions_by_run(spark, d).filter("n_reads > 0").count() > 0
    blocks = mapping.compare_assemblies(spark, d, f"{tmp_out}/compared")
    assert blocks.filter("link = 'first'").count() == blocks.select("query_file", "query_line").distinct().count() > 0
    assert spark.read.text(f"{tmp_out}/compared/paf").count() == blocks.count()
