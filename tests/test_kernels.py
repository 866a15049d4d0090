import random
import tracemalloc

import numpy as np

from kmerflow.functions.chaining import (brute_force_chains, chain_groups, gap_cost, mapq_value,
                                         select_primary)
from kmerflow.functions.kmers import (brute_force_minimizers, kmer_hash_scalar,
                                      minimizers_of_strings)


def _kernel(seqs, k=15, w=10, tile=1 << 20, max_letters=1 << 23):
    return sorted((int(a), int(b), int(c), int(d))
                  for t in minimizers_of_strings(seqs, k, w, tile, max_letters)
                  for a, b, c, d in zip(*t))


def test_minimizer_example():
    seq = "ACGTTGCATGTCGCATGATGCATGAGAGCTACGATCGATT"
    assert [(p, h, r) for _, p, h, r in _kernel([seq])] == [
        (4, 180520725, 1), (11, 77687351, 0), (21, 84980316, 0)]


def test_short_sequence_gives_nothing():
    assert _kernel(["A" * 23]) == []


def test_runs_lowercase_and_gaps():
    assert _kernel(["acgttgcatgtcgcatgatgcatgagagctacgatcgatt"]) == _kernel(
        ["ACGTTGCATGTCGCATGATGCATGAGAGCTACGATCGATT"])
    run = _kernel(["A" * 40])
    assert len(run) == 40 - 15 + 1  # every window ties, all kept
    # No k-mer covering the N at offset 10 (starts 0 to 10) is ever chosen.
    assert all(p > 10 for _, p, _, _ in _kernel(["ACGTTGCATG" + "N" + "ACGTTGCATGTCGCATGATG"]))


def test_kernel_matches_brute_force_across_tiles():
    rng = random.Random(7)
    for _ in range(150):
        seqs = ["".join(rng.choice(rng.choice(["ACGT", "ACGTN", "acgtRY", "AC"]))
                        for _ in range(rng.randint(0, 160))) for _ in range(rng.randint(1, 5))]
        k, w = rng.choice([3, 5, 15]), rng.choice([1, 4, 10])
        exp = sorted((i, p, h, r) for i, s in enumerate(seqs) if len(s) >= k + w - 1
                     for p, h, r in brute_force_minimizers(s, k, w))
        assert _kernel(seqs, k, w, tile=rng.choice([1, 7, 50, 1 << 20]),
                       max_letters=rng.choice([5, 64, 1 << 23])) == exp


def test_hash_is_strand_independent():
    km = "ACGTTGCATGTCGCA"
    rc = km[::-1].translate(str.maketrans("ACGT", "TGCA"))
    assert kmer_hash_scalar(km)[0] == kmer_hash_scalar(rc)[0]
    assert kmer_hash_scalar("ACGTNACGTACGTAC") is None


def test_chain_example_and_mapq():
    anchors = [(100, 0), (110, 10), (130, 30), (155, 50), (9000, 70)]
    assert brute_force_chains(anchors) == [(100, 170, 0, 65, 4, 54, 55)]
    a = np.array(anchors, dtype=np.int64)
    z = np.zeros(len(a), dtype=np.int64)
    r = chain_groups(z, z, z, z, a[:, 0], a[:, 1])
    assert (r["x0"].tolist(), (r["x1"] + 15).tolist(), r["n_anchors"].tolist(),
            r["score"].tolist(), r["n_match"].tolist()) == ([100], [170], [4], [54], [55])
    for s, s2, m, q in [(54, 0, 4, 60), (40, 0, 3, 44), (100, 60, 5, 36), (200, 180, 30, 21),
                        (200, 200, 30, 0)]:
        assert mapq_value(s, s2, m) == q


def test_gap_cost():
    assert gap_cost(np.array([0, 1, 2, 3, 4, 100]), 15).tolist() == [0, 0, 0, 0, 1, 18]


def test_chain_kernel_matches_brute_force():
    rng = random.Random(11)
    for _ in range(100):
        groups = {}
        for _ in range(rng.randint(1, 6)):
            key = (rng.randint(0, 2), rng.randint(0, 2), rng.randint(0, 1))
            base = rng.randint(0, 5000)
            pts = groups.setdefault(key, set())
            for _ in range(rng.randint(0, 90)):
                t = rng.randint(0, 2000)
                pts.add((base + t + rng.randint(-20, 20), t) if rng.random() < 0.7
                        else (rng.randint(0, 9000), rng.randint(0, 2000)))
        exp, cols = set(), [[], [], [], [], []]
        for key, pts in groups.items():
            exp |= {key + c for c in brute_force_chains(list(pts))}
            for x, y in pts:
                for c, v in zip(cols, (key[0], key[1], key[2], x, y)):
                    c.append(v)
        row, tid, strand, x, y = (np.array(c, dtype=np.int64) for c in cols)
        r = chain_groups(row, tid, tid * 0, strand, x, y)
        got = set(zip(r["row"].tolist(), r["tid"].tolist(), r["strand"].tolist(), r["x0"].tolist(),
                      (r["x1"] + 15).tolist(), r["y0"].tolist(), (r["y1"] + 15).tolist(),
                      r["n_anchors"].tolist(), r["score"].tolist(), r["n_match"].tolist()))
        assert got == exp


def test_two_identical_targets_give_one_primary_and_one_secondary():
    g = np.zeros(2, dtype=np.int64)
    score = np.array([54, 54])
    is_p, mapq, s2 = select_primary(g, score, np.array([1, 2]), g, np.array([100, 100]),
                                    np.array([0, 0]), np.array([170, 170]), np.array([65, 65]),
                                    np.array([4, 4]))
    assert is_p.tolist() == [True, False]
    assert mapq.tolist() == [0, 0] and s2.tolist() == [54, -1]
    # Per-shard selection: each chain is alone in its group, so both are primary.
    is_p, mapq, _ = select_primary(np.array([0, 1]), score, np.array([1, 2]), g, np.array([100, 100]),
                                   np.array([0, 0]), np.array([170, 170]), np.array([65, 65]),
                                   np.array([4, 4]))
    assert is_p.tolist() == [True, True] and mapq.tolist() == [60, 60]


def test_chain_stream_carries_queries_across_batches():
    import pyarrow as pa

    from kmerflow.operators.mapping import CHAIN_DEFAULTS, QUERY_KEY, _chain, _mark_primaries

    rng = random.Random(5)
    rows = []
    for q in range(40):
        base = rng.randint(0, 10000)
        for t in range(rng.randint(0, 30)):
            rows.append(("f", q, 200, q % 3, 0, q % 2, base + 7 * t + rng.randint(0, 2), 5 * t))
    names = ["query_file", "query_line", "query_len", "tid", "shard_id", "strand", "x", "y"]
    table = pa.table({n: [r[i] for r in rows] for i, n in enumerate(names)})

    def run(batch_rows, min_rows):
        chains = _chain(QUERY_KEY, 15, CHAIN_DEFAULTS, min_rows)(iter(table.to_batches(max_chunksize=batch_rows)))
        out = _mark_primaries(QUERY_KEY, min_rows)(chains)
        return sorted(tuple(r.values()) for b in out for r in b.to_pylist())

    whole = run(len(rows), 1 << 20)
    assert whole
    for size, min_rows in [(1, 1), (7, 5), (33, 40), (100, 1)]:
        assert run(size, min_rows) == whole


def test_long_query_is_chained_in_parts_at_gaps():
    import pyarrow as pa

    from kmerflow.operators.mapping import CHAIN_DEFAULTS, QUERY_KEY, _chain, whole_groups

    # One contig on one target: 50 blocks of anchors with gaps that no chain crosses.
    x = np.concatenate([i * 20_000 + 100 * np.arange(40) for i in range(50)])
    n = len(x)
    table = pa.table({"query_file": ["f"] * n, "query_line": np.zeros(n, int), "query_len": np.full(n, 2_000_000),
                      "tid": np.ones(n, int), "shard_id": np.zeros(n, int), "strand": np.zeros(n, int), "x": x, "y": x})
    batches = table.to_batches(max_chunksize=64)
    parts = list(whole_groups(iter(batches), [*QUERY_KEY, "tid", "strand"], 5000, 100))
    assert max(p.num_rows for p in parts) < 200 and sum(p.num_rows for p in parts) == n

    def run(min_rows):
        return [tuple(r.values()) for b in _chain(QUERY_KEY, 15, CHAIN_DEFAULTS, min_rows)(iter(batches)) for r in b.to_pylist()]

    assert len(run(100)) == 50 and sorted(run(100)) == sorted(run(1 << 20))


def test_minimizers_of_long_sequences_take_little_memory():
    seq = "".join(random.Random(5).choices("ACGT", k=1 << 22))
    tracemalloc.start()
    try:
        found = sum(len(pos) for _, pos, _, _ in minimizers_of_strings([seq], 15, 10))
        assert found > len(seq) // 10 and tracemalloc.get_traced_memory()[1] < 150 << 20
    finally:
        tracemalloc.stop()


def test_batches_are_cut_by_their_text():
    import pyarrow as pa
    from kmerflow.operators.sketch import short_batches
    texts = ["A" * 4, None, "", "C" * 6, "G" * 25, "T", None]
    batches = [pa.record_batch({"no": list(range(7)), "seq": texts}), pa.record_batch({"no": pa.array([], pa.int64()), "seq": pa.array([], pa.string())})]
    cut = [b.column("seq").to_pylist() for b in short_batches(batches, "seq", 10)]
    assert cut == [texts[:4], texts[4:5], texts[5:]]


def test_lone_anchors_are_left_out_before_chaining(monkeypatch):
    import pyarrow as pa
    from kmerflow.operators import mapping as mp
    seen, chain = [], mp.chain_groups
    monkeypatch.setattr(mp, "chain_groups", lambda row, *a, **b: seen.append(row.size) or chain(row, *a, **b))
    # Made-up anchors: query 1 has four in line on target 7, all others are alone.
    places = [(0, 3, 10, 5), (1, 2, 50, 9), *[(1, 7, 100 + 20 * i, 20 * i) for i in range(4)], (1, 7, 90_000, 8), (2, 7, 4, 4)]
    rows = pa.Table.from_pylist([dict(query_no=0, query_line=q, query_len=200, tid=t, shard_id=0, strand=0, x=x, y=y)
                                 for q, t, x, y in places])
    found = [r for b in mp._chain(mp.NUMBERED_KEY, 15, mp.CHAIN_DEFAULTS)(iter(rows.to_batches())) for r in b.to_pylist()]
    assert seen == [4]
    assert [(r["query_line"], r["tid"], r["target_start"], r["n_anchors"]) for r in found] == [(1, 7, 100, 4)]


def test_python_gets_long_sequences_in_short_tiles(spark):
    from kmerflow.operators.sketch import minimizers, sequence_tiles
    rng = random.Random(4)
    seqs = {"long": "".join(rng.choice("ACGT") for _ in range(50_000)), "other letters": "ACGTTGCATé𝄞GTCGCA" * 300,
            "short": "ACGT", "none": None}
    df = spark.createDataFrame(list(seqs.items()), "name string, seq string")
    tiles = sequence_tiles(df, ["name"], "seq", 15, 10, "seq_len", 2048).collect()
    assert max(len(t["_piece"]) for t in tiles) <= 2048 + 9 + 23
    assert {(t["name"], t["seq_len"]) for t in tiles} == {("long", 50_000), ("other letters", 5_100)}
    found = sorted((r["name"], r["pos"], r["hash"], r["rev"]) for r in minimizers(df, ["name"]).collect())
    assert found == sorted((n, *m) for n, s in seqs.items() if s for m in brute_force_minimizers(s, 15, 10))
