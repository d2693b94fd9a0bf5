"""Queries that run each operator on a full corpus table with its production parameters."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from castgraph.llm.decontamination import find_contamination
from castgraph.llm.jaccard import JaccardJoin
from castgraph.llm.licenses import scan_licenses
from castgraph.llm.main_text import extract_main_text
from castgraph.llm.ngram_counts import train_ngram_model
from castgraph.llm.packing import pack_documents
from castgraph.llm.quality import assess_quality
from castgraph.llm.shingle_sets import Similarity
from castgraph.llm.tables import read_table
from castgraph.llm.token_shards import read_token_shards, write_token_shards
from castgraph.llm.tokenization import DocumentEncoder, get_tokenizer_path
from castgraph.llm.toxicity import ToxicityModel, train_toxicity_model
from castgraph.llm.warc_reader import read_warc, resolve_revisits
from castgraph.llm.warc_writer import write_warc
from castgraph.workspace import scratch_path


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, and whether its label was held out."""
    scored = train_toxicity_with_holdout(spark, data_dir).score(
        read_table(spark, data_dir, "documents")
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", (_assign_fold(5) == 0).alias("held_out"), "score", predicted
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 6 of 7 folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _assign_fold(7) == 2
    model = train_ngram_model(docs.where(~held_out), scratch_path(spark, "ngrams"))
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def stored_token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token shards, then read back each one's offset and checksum."""
    encoder = DocumentEncoder(spark, get_tokenizer_path("word_bpe_49k.json"), end_id=2)
    path = scratch_path(spark, "tokens")
    write_token_shards(read_table(spark, data_dir, "documents"), path, encoder)
    stored = read_token_shards(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license texts and notices found in each document, with their positions."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding its site's template."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and link count at Jaccard >= 0.9 on 3-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return JaccardJoin(docs, Similarity(width=3, threshold=0.9)).components()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in packed sequences of 2,048 tokens."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives, then read back each one's record and payload metadata."""
    path = scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), path)
    payload_bytes = F.octet_length("payload").cast("long")
    records = read_warc(spark, path).withColumn("payload_bytes", payload_bytes)
    return resolve_revisits(records, "payload_bytes", "payload_digest").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether it is kept after boilerplate removal."""
    results = assess_quality(read_table(spark, data_dir, "documents"))
    n_removed_lines = F.size("removed_lines").cast("long")
    return results.withColumn("n_removed_lines", n_removed_lines).drop("removed_lines")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap, matching word 10-grams or whole shorter items."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, items).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.coalesce(F.array_max("matches.length"), F.lit(0)).alias("longest_match"),
    )


def train_toxicity_with_holdout(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train the toxicity model on 4 of 5 label folds, holding out the other for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return train_toxicity_model(docs, labels.where(_assign_fold(5) != 0))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents with the byte-level tokenizer, and add a checksum of each chunk's ids."""
    encoder = DocumentEncoder(
        docs.sparkSession, get_tokenizer_path("byte_bpe_50k.json"), end_id=0
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_documents(docs, encoder, capacity=2048).select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


def _assign_fold(n_folds: int) -> Column:
    """Assign a fold from the CRC32 of ``doc_id`` as a string. Null ids go to fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")), F.lit(0)) % n_folds
