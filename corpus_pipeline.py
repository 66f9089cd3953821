"""Pipeline from raw documents to packed training sequences: filter, deduplicate, mix and pack.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last return the ``documents`` schema: doc_id, text, lang, source and n_chars.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridweather.llm.frames import materialise
from gridweather.llm.jaccard_join import drop_near_duplicates
from gridweather.llm.line_dedup import remove_repeated_chunks
from gridweather.llm.mixing import mix_sources
from gridweather.llm.quality import drop_low_quality
from gridweather.llm.queries import MIX_CONFIG, read_table, pack_training_documents
from gridweather.llm.words import WORD_PATTERN

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs.select(COLUMNS))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove line chunks seen earlier in the corpus, and drop documents left with no words."""
    has_removed_lines = F.col("n_removed_lines") > 0
    return (
        remove_repeated_chunks(docs.select(COLUMNS))
        .filter(~has_removed_lines | F.col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars",
            F.when(has_removed_lines, F.length("text")).otherwise(F.col("n_chars")),
        )
        .select(COLUMNS)
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near duplicates."""
    return drop_near_duplicates(docs.select(COLUMNS))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each source to its share of words; upsampled documents repeat with the same id."""
    docs = docs.select(COLUMNS)
    sampled_docs = mix_sources(docs, MIX_CONFIG).taken_documents(docs)
    return sampled_docs.withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mixed corpus and return each chunk's token ids and position in a sequence."""
    return pack_training_documents(docs)


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", dedup_lines),
    ("near_duplicates", dedup_documents),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
