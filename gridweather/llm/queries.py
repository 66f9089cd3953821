"""Queries that run each corpus operator with production settings on a full table in a snapshot directory."""

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.llm import warc
from gridweather.llm.frames import require
from gridweather.llm.jaccard_join import cluster_near_duplicates
from gridweather.llm.line_dedup import remove_repeated_chunks
from gridweather.llm.mixing import MixConfig, mix_sources
from gridweather.llm.neighbours import find_nearest_neighbours
from gridweather.llm.packing import pack_documents
from gridweather.llm.quality import evaluate_quality
from gridweather.llm.substring_dedup import remove_repeats
from gridweather.llm.token_counts import UnigramModel, count_tokens
from gridweather.llm.words import split_words
from gridweather.runtime import create_scratch_dir

MIX_CONFIG = MixConfig(weights=(5, 2, 1), total=1.5, max_repeats=2)
END_OF_DOCUMENT_ID = 1


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    require(
        bool(tokenizer_dir), f"set TOKENIZER_DIR to the folder that holds {filename}"
    )
    return str(Path(tokenizer_dir) / filename)


def find_near_duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and match count, at a Jaccard threshold of 0.8 on 5-word shingles."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def build_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document word usage for a source mix weighted 5:2:1 and sized at 150% of the corpus."""
    return mix_sources(read_table(spark, data_dir, "documents"), MIX_CONFIG).usage()


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the runs of lines that occur earlier in the corpus."""
    docs_df = read_table(spark, data_dir, "documents")
    return remove_repeated_chunks(docs_df).select("doc_id", "text", "n_removed_lines")


def find_embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 approximate nearest neighbours of each embedding whose id is divisible by 100."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings_df.filter(F.col("vec_id") % 100 == 0), embeddings_df, k=10
    )


def count_document_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using a unigram model with a 32,000-piece vocabulary."""
    model = UnigramModel.from_sentencepiece(
        resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)
    )
    docs_df = read_table(spark, data_dir, "documents")
    return count_tokens(docs_df, model, keep=("doc_id", "lang", "source"))


def run_archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC with deduplicated payloads, read them back, and return per-page metadata."""
    chunks_df = warc.pages_to_chunks(read_table(spark, data_dir, "pages"))
    archives = warc.write_archives(chunks_df, create_scratch_dir(spark, "archives"))
    return warc.resolve_archived_pages(warc.read_chunks(archives))


def evaluate_document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether they are typical for its language and source."""
    quality_df = evaluate_quality(read_table(spark, data_dir, "documents"))
    return quality_df.drop("n_lines", "n_capitals")


def deduplicate_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages of 20+ words; return per-document word counts and a hash of what remains."""
    deduplicated_df = remove_repeats(
        read_table(spark, data_dir, "documents"), min_words=20
    )
    return deduplicated_df.withColumn("kept", split_words(F.col("text"))).select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.array_join("kept", " "), 256).alias("kept_sha256"),
    )


def describe_packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position and checksum of each document piece packed into 2,048-token sequences."""
    pieces_df = pack_training_documents(
        read_table(spark, data_dir, "documents"), tokenizer_dir
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def pack_training_documents(
    docs_df: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents using the byte-level BPE tokenizer with a 50,000-token vocabulary."""
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    return pack_documents(docs_df, tokenizer_path, END_OF_DOCUMENT_ID)
