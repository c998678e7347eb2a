"""Run each corpus operator with default settings on a directory of datasets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventkeep.llm import neighbours, sharding
from eventkeep.llm.corpus import read_dataset
from eventkeep.llm.html_text import extract_articles
from eventkeep.llm.importance import resample
from eventkeep.llm.jaccard import find_near_duplicate_groups
from eventkeep.llm.labels import compute_positive_rate, sample_labelled_texts
from eventkeep.llm.license_rules import RULES
from eventkeep.llm.licenses import scan_licenses
from eventkeep.llm.mixing import plan_mixture
from eventkeep.llm.packing import pack_tokens
from eventkeep.llm.passages import remove_repeated_passages
from eventkeep.llm.quality import assess_quality, fit_quality_model
from eventkeep.llm.text import to_utf8_bytes
from eventkeep.llm.tokens import Tokenizer
from eventkeep.sources.scratch import materialize, create_scratch_folder

# Maximum number of labelled documents used to fit the importance resampling target model.
TARGET_ROWS = 100_000
N_SHARDS = 24
# Storage overhead per record, in addition to its text.
RECORD_OVERHEAD_BYTES = 8
# Mentions of these licenses are always reported, even if another rule overrides the match.
BASE_PHRASES = ("gnu general public license", "apache license", "cc by", "mit license")
N_NEIGHBOURS = 20
QUERY_ID_MODULUS = 20


def resampled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether it was sampled.

    Documents labelled good form the target distribution, and their share sets the sampling rate.
    """
    docs = read_dataset(spark, data_dir, "documents")
    labels = read_dataset(spark, data_dir, "labels")
    target = sample_labelled_texts(docs, labels, TARGET_ROWS).where("good")
    return resample(docs, target, compute_positive_rate(labels))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality probability and rule-based filter result."""
    docs = read_dataset(spark, data_dir, "documents")
    model = fit_quality_model(docs, read_dataset(spark, data_dir, "labels"))
    assessed = docs.select("doc_id", assess_quality("text", model).alias("quality"))
    return assessed.select("doc_id", "quality.*")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample a corpus-sized token budget with smoothed source weights, one row per draw."""
    docs = read_dataset(spark, data_dir, "documents")
    return plan_mixture(docs, Tokenizer(spark).count("text")).draws


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to one of 24 byte-balanced shards and a position (``slot``) in it."""
    records = read_dataset(spark, data_dir, "documents").select(
        "doc_id",
        (
            F.octet_length(to_utf8_bytes("text")).cast("bigint") + RECORD_OVERHEAD_BYTES
        ).alias("size"),
        F.crc32(to_utf8_bytes("text")).alias("text_crc32"),
    )
    records = materialize(records)
    loads = sharding.compute_slot_loads(records, "size")
    slot_map = sharding.SlotMapStore(spark, create_scratch_folder(spark)).rebalance(
        loads, N_SHARDS
    )
    return sharding.assign_shards(records, slot_map, loads).select(
        *records.columns,
        F.lit("bytes").alias("law"),
        "shard",
        F.col("position").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
        "virtual_slot",
        F.lit(slot_map.version).alias("map_version"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's tokens and position."""
    return pack_tokens(read_dataset(spark, data_dir, "documents"), Tokenizer(spark))


def similar_document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return find_near_duplicate_groups(read_dataset(spark, data_dir, "documents"))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses and the match positions for the four most common ones."""
    base_rule_ids = [
        index for index, rule in enumerate(RULES) if rule.pattern in BASE_PHRASES
    ]
    scanned = scan_licenses(read_dataset(spark, data_dir, "documents"))
    base_matches = F.filter(
        "detections", lambda detection: detection["rule"].isin(base_rule_ids)
    )
    return scanned.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        F.array_join(F.sort_array(F.array_distinct("base.label")), ",").alias(
            "base_labels"
        ),
        F.array_join(F.sort_array(F.array_union("base.label", "labels")), ",").alias(
            "labels"
        ),
        "score",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    embeddings = read_dataset(spark, data_dir, "embeddings")
    queries = embeddings.where(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    index = neighbours.build_index(embeddings)
    radius = neighbours.calibrate_radius(index, queries, N_NEIGHBOURS)
    return neighbours.find_nearest_neighbours(index, queries, N_NEIGHBOURS, radius)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    articles = extract_articles(read_dataset(spark, data_dir, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("bigint"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages duplicated from earlier documents and return the text and removed spans."""
    docs = read_dataset(spark, data_dir, "documents")
    return remove_repeated_passages(docs.select("doc_id", "text"))
