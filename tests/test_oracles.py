"""Each job against its reference SQL, run by DuckDB over the same tables."""

import datetime
import os

import duckdb
import pytest

from kmerflow.plans import assembly, chunks, farm, mapping, records, reports

CASES = {
    "read_fastq": (records.read_fastq, records.READ_FASTQ_SQL),
    "read_fasta": (records.read_fasta, records.READ_FASTA_SQL),
    "read_sequences": (records.read_sequences, records.READ_SEQUENCES_SQL),
    "assemble_records": (records.assemble_records, records.ASSEMBLE_RECORDS_SQL),
    "validate_records": (records.validate_records, records.VALIDATE_RECORDS_SQL),
    "flatten_records": (records.flatten_records, records.FLATTEN_RECORDS_SQL),
    "duplicate_read_names": (records.duplicate_read_names, records.DUPLICATE_READ_NAMES_SQL),
    "sequence_stats": (records.sequence_stats, records.SEQUENCE_STATS_SQL),
    "quality_stats": (records.quality_stats, records.QUALITY_STATS_SQL),
    "read_length_histogram": (records.read_length_histogram, records.READ_LENGTH_HISTOGRAM_SQL),
    "manifest_check": (records.manifest_check, records.MANIFEST_CHECK_SQL),
    "late_files": (records.late_files, records.LATE_FILES_SQL),
    "target_catalog": (assembly.target_catalog, assembly.TARGET_CATALOG_SQL),
    "target_stats": (assembly.target_stats, assembly.TARGET_STATS_SQL),
    "minimizers": (assembly.minimizers, assembly.MINIMIZERS_SQL),
    "build_index": (assembly.build_index, assembly.BUILD_INDEX_SQL),
    "filter_repeats": (assembly.filter_repeats, assembly.FILTER_REPEATS_SQL),
    "repeat_hashes": (assembly.repeat_hashes, assembly.REPEAT_HASHES_SQL),
    "hot_hashes": (assembly.hot_hashes, assembly.HOT_HASHES_SQL),
    "index_stats": (assembly.index_stats, assembly.INDEX_STATS_SQL),
    "auto_shard_targets": (assembly.auto_shard_targets, assembly.AUTO_SHARD_TARGETS_SQL),
    "assign_chunks": (chunks.assign_chunks, chunks.ASSIGN_CHUNKS_SQL),
    "work_units": (chunks.work_units, chunks.WORK_UNITS_SQL),
    "chunk_balance": (chunks.chunk_balance, chunks.CHUNK_BALANCE_SQL),
    "read_minimizers": (records.read_minimizers, mapping.READ_MINIMIZERS_SQL),
    "seed_anchors": (mapping.seed_anchors, mapping.SEED_ANCHORS_SQL),
    "file_containment": (reports.file_containment, reports.FILE_CONTAINMENT_SQL),
    "unit_timing": (farm.unit_timing, farm.UNIT_TIMING_SQL),
    "worker_load": (farm.worker_load, farm.WORKER_LOAD_SQL),
    "slowest_units": (farm.slowest_units, farm.SLOWEST_UNITS_SQL),
    "failed_units": (farm.failed_units, farm.FAILED_UNITS_SQL),
    "log_output_mismatch": (farm.log_output_mismatch, farm.LOG_OUTPUT_MISMATCH_SQL),
    "unit_status": (farm.unit_status, farm.UNIT_STATUS_SQL),
    "read_paf": (farm.read_paf, farm.READ_PAF_SQL),
    "ingest_aligner_output": (farm.ingest_aligner_output, farm.INGEST_ALIGNER_OUTPUT_SQL),
    "hit_summary": (farm.hit_summary, farm.HIT_SUMMARY_SQL),
}

TABLES = ["genome_lines", "shard_files", "read_lines", "read_files", "aligner_output", "unit_runs"]


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None) if v.tzinfo else v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_dir):
    d = os.path.join(data_dir, request.param)
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return d, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, tables, name):
    d, con = tables
    job, sql = CASES[name]
    df = job(spark, d)
    cols = df.columns
    got = sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=repr)
    rel = con.sql(sql)
    idx = [rel.columns.index(c) for c in cols]
    exp = sorted((tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()), key=repr)
    assert got == exp
