"""Corpus jobs over the tables of a folder: each applies one operator to a whole table."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kmerflow.config import job_dir, stored, table
from kmerflow.llm import (bpe, fingerprints, language_id, mixing, near_dedup, passages, quality, search, sharding,
                          token_alignment, token_files, toxicity, url_reputation)

URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"),
             ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all documents takes from each, by source targets."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    # The mix reads its rows several times; their words are counted once.
    sized = stored(docs.select("doc_id", "source", mixing.word_count("text").alias("size")), "document_sizes")
    return (mixing.mix_to_targets(sized, size_col="size")
            .select("row.doc_id", "size", "source_size", "target",
                    (F.col("copies") * F.col("size")).cast("long").alias("taken"), "copies"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents into shards in random order; what the shards hold, by shard and slot."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long")
    numbered = sharding.shuffle_into_shards(table(spark, tables_dir, "documents"), size_col=size)
    shards = sharding.write_shards(numbered, job_dir(spark, "document_shards"))
    text = F.coalesce("row.text", F.lit(""))
    return shards.select(
        "row.doc_id", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def fingerprint_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every text and of an edited copy whose second half comes from the next document."""
    docs = (table(spark, tables_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .withColumn("sketch", fingerprints.sketch(F.col("text"))))
    rows = fingerprints.with_next(docs, "doc_id", ["text", "sketch"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n - half),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), half))
    rows = rows.select("doc_id", n.cast("long").alias("n_chars"), "sketch", "next_sketch", edited.alias("edited"))
    rows = rows.withColumn("edited_sketch", fingerprints.sketch(F.col("edited")))
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprints.as_text(F.col("sketch")).alias("fingerprint"),
        fingerprints.as_text(F.col("edited_sketch")).alias("edited_fingerprint"),
        fingerprints.resemblance(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        fingerprints.resemblance(F.col("sketch"), F.col("next_sketch")).alias("near_next"))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule or reputation verdict for every page's URL.

    A page shows the document whose id ends its path; a label of low quality or
    toxicity for that document makes the page a bad one.
    """
    pages = table(spark, tables_dir, "pages").select("page_id", "url")
    labels = table(spark, tables_dir, "labels").select(
        "doc_id", F.when((F.col("quality") == 0) | (F.col("toxic") == 1), 1)
        .when(F.col("quality").isNotNull(), 0).alias("bad"))
    shown = F.regexp_extract(url_reputation.path_of(F.col("url")), r"/(\d{1,18})(?:\.html|/)?$", 1)
    judged = (pages.select("url", F.when(shown != "", shown.cast("long")).alias("doc_id"))
              .join(labels, "doc_id").select("url", "bad"))
    return url_reputation.judge_urls(pages, judged, URL_RULES)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_dedup.near_duplicate_groups(table(spark, tables_dir, "documents"))


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


TOKEN_COLUMNS = {"n_tokens": ("long", lambda e: e.n_tokens),
                 "ids_sha256": ("string", lambda e: _digest(e.ids_text)),
                 "decoded_sha256": ("string", lambda e: _digest(e.decoded))}


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_tokenizer() -> str:
    """The byte-level tokenizer as JSON text."""
    with open(tokenizer_path("byte_bpe_50k.json"), encoding="utf-8") as f:
        return f.read()


def encode_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    return bpe.encode_texts(table(spark, tables_dir, "documents"), tokenizer_path(), derive=TOKEN_COLUMNS)


def remove_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without passages that repeat in the corpus."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    cleaned = passages.remove_repeats(docs)
    return cleaned.select("row.doc_id", F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("long").alias("n_bytes"),
                          "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of them is held out from learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    said = language_id.identify_languages(docs, ~held_out(4, 2))
    return said.select("doc_id", held_out(4, 2).alias("held_out"), F.col("language").alias("lang_pred"), "score",
                       "cross_entropy", "rejected")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that no model may learn from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.FactorizationMachine:
    """Fitted on the labels that aren't held out."""
    learn = labels.filter(~held_out(5, 0)).select(F.col("doc_id").alias("id"), "toxic")
    return toxicity.fit_on_labels(docs.select(F.col("doc_id").alias("id"), "text"), learn)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out from learning."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    machine = toxicity_model(docs, table(spark, tables_dir, "labels"))
    return toxicity.score_toxicity(docs, machine).select(
        "doc_id", held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = table(spark, tables_dir, "labels").select(F.col("doc_id").alias("id"), "quality")
    return quality.judge_quality(docs, quality.fit_on_labels(docs.withColumnRenamed("doc_id", "id"), labels))


def pack_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents, each ended by id 0, as compact files; what the files hold."""
    tokens = token_files.encode_texts(table(spark, tables_dir, "documents"), byte_tokenizer(), end_id=0)
    stored_tokens = stored(tokens, "document_tokens", compression="zstd")
    path = job_dir(spark, "token_files")
    token_files.write_tokens(stored_tokens, path)
    return token_files.read_tokens(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    found = search.search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(F.col("query").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def align_tokenizers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the tokens of a byte-level and a sentencepiece tokenizer end together in every document."""
    with open(tokenizer_path("piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    aligned = stored(token_alignment.align_tokens(table(spark, tables_dir, "documents"), byte_tokenizer(), model),
                     "aligned_tokens", compression="zstd")
    links = token_alignment.judge_links(aligned, token_alignment.count_links(aligned))
    return links.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("").alias("groups_sha256"))
