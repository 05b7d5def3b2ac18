"""Corpus jobs. Each reads its input tables from `<table>.parquet` in a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.chat import ChatTemplate, format_conversations
from ordermill.llm.decontamination import find_benchmark_matches, flag_contaminated
from ordermill.llm.embeddings import group_similar_vectors
from ordermill.llm.language import fit_languages
from ordermill.llm.language_model import fit_language_model
from ordermill.llm.near_duplicates import group_near_duplicates
from ordermill.llm.packing import chunk_documents, pack_chunks
from ordermill.llm.sampling import in_fold
from ordermill.llm.tokens import Vocabulary, count_tokens
from ordermill.llm.toxicity import fit_toxicity
from ordermill.llm.warc import index_pages, read_archives, write_archives
from ordermill.scratch import new_scratch_path

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 2048


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a toxicity classifier on four of five label folds and score every document."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity(docs, read_table(spark, source, "labels").where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Return a contamination flag and the number of matching benchmark items per document."""
    docs = read_table(spark, source, "documents")
    return flag_contaminated(
        docs, find_benchmark_matches(docs, read_table(spark, source, "benchmark"))
    )


def packed_sequences(
    spark: SparkSession,
    source: str,
    tokenizer: str = PACKING_TOKENIZER,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Chunk every document and assign each chunk a position in a training sequence."""
    return build_packing_manifest(
        read_table(spark, source, "documents"), tokenizer, capacity
    )


def build_packing_manifest(
    docs: DataFrame, tokenizer: str = PACKING_TOKENIZER, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return the packed chunks of `docs`, with token ids replaced by a CRC32 checksum."""
    chunks = chunk_documents(docs, Vocabulary.load(tokenizer), capacity, end_id=0)
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), capacity
    )


def archived_pages(
    spark: SparkSession, source: str, archive: str | None = None
) -> DataFrame:
    """Write the pages as WARC files to a new directory, then read them back and index them."""
    archive = archive or new_scratch_path(spark)
    write_archives(read_table(spark, source, "pages"), archive)
    return index_pages(read_archives(spark, archive))


def token_counts(
    spark: SparkSession,
    source: str,
    tokenizer: str = "byte_bpe_50k.json",
    limit: int = 1024,
) -> DataFrame:
    """Count the bytes and tokens of every document, and flag those over a limit."""
    return count_tokens(
        read_table(spark, source, "documents"), Vocabulary.load(tokenizer), limit
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Train a language identifier on four of five folds and predict every document's language."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(5, 0)
    model = fit_languages(docs.where(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.predict("text").alias("found")
    )
    return predictions.select("doc_id", "held_out", "found.*").withColumnRenamed(
        "lang", "lang_pred"
    )


def duplicate_documents(
    spark: SparkSession, source: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Group exact and near-duplicate documents, and select one representative per group."""
    return group_near_duplicates(
        read_table(spark, source, "documents"), shingle_words, threshold
    )


def chat_transcripts(spark: SparkSession, source: str) -> DataFrame:
    """Format every conversation for training with a loss mask, and flag out-of-order turns."""
    return format_conversations(
        read_table(spark, source, "conversations"), ChatTemplate()
    )


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Train a language model on six of seven folds and score every document."""
    docs = read_table(spark, source, "documents")
    held_out = in_fold(7, 2)
    scores = fit_language_model(docs.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def duplicate_embeddings(
    spark: SparkSession, source: str, min_cosine: float = 0.98
) -> DataFrame:
    """Group each label's embeddings by cosine similarity, and select one to keep per group."""
    return group_similar_vectors(read_table(spark, source, "embeddings"), min_cosine)


JOBS = (
    toxicity_scores,
    benchmark_contamination,
    packed_sequences,
    archived_pages,
    token_counts,
    document_languages,
    duplicate_documents,
    chat_transcripts,
    language_model_scores,
    duplicate_embeddings,
)
