"""Queries that run each operator with its production settings on the tables in a data directory.

The directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding) and ``pages`` (page_id, url, html), each stored as ``<name>.parquet``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from caudal.llm.ball_tree import InnerProductIndex
from caudal.llm.licenses import scan_licenses
from caudal.llm.mixing import assign_cyclic_weights, mix_sources
from caudal.llm.multi_index import HammingIndex
from caudal.llm.near_duplicates import find_near_duplicates
from caudal.llm.packing import pack_documents
from caudal.llm.quality import fit_quality_model
from caudal.llm.token_files import read_token_files, write_token_files
from caudal.llm.tokenizing import Vocabulary
from caudal.llm.toxicity import CATEGORY_SEEDS, fit_toxicity_chain
from caudal.llm.training import is_held_out
from caudal.llm.url_filter import filter_urls
from caudal.operators.frames import create_literal_df
from caudal.sources.input_tables import InputTable
from caudal.storage.locations import Location
from caudal.storage.workspace import create_scratch_folder

TOKENIZER_FILE = "word_bpe_49k.json"
STORED_END_ID, PACKED_END_ID = 1, 2

# Classification thresholds: inclusive (>=) for quality, exclusive (>) for toxicity.
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.3, 0.5

SOURCE_WEIGHTS = (5, 2, 1)

URL_RULE_SCHEMA = "verdict string, host string, path string"
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory, repartitioning it if it is too small to give every core an input split."""
    location = Location(spark, data_dir) / f"{table_name}.parquet"
    return InputTable(location, spark.read.parquet(location.path).schema).read()


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels of the documents that are not in the holdout set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def compute_stored_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the documents through token files and return each one's offset, token count and checksum."""
    output_dir = create_scratch_folder(spark).path
    vocabulary = Vocabulary(spark, TOKENIZER_FILE, STORED_END_ID)
    write_token_files(read_table(spark, data_dir, "documents"), output_dir, vocabulary)
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def find_nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 nearest neighbours by Euclidean distance for every 100th embedding."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return HammingIndex(embeddings, k=10).nearest(embeddings.filter("vec_id % 100 = 0"))


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 inner products for every 50th embedding, with components quantized in steps of 1/256."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return InnerProductIndex(embeddings, scale=256).top(
        embeddings.filter("vec_id % 50 = 0"), k=5
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label from a model trained without the holdout set."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_quality_model(docs, training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), model.score().alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using 3-word shingles and a Jaccard threshold of 0.85."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), shingle_words=3, similarity=0.85
    )


def find_declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the common licenses declared in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def compute_packed_sequence_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position and checksum of each document chunk after packing. Each chunk is a complete sequence."""
    vocabulary = Vocabulary(spark, TOKENIZER_FILE, PACKED_END_ID)
    sequences = pack_documents(read_table(spark, data_dir, "documents"), vocabulary)
    return sequences.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "batch",
    )


def compute_mixture_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mixture the same size as the corpus."""
    docs = read_table(spark, data_dir, "documents")
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).taken()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and the category probabilities that feed into them."""
    docs = read_table(spark, data_dir, "documents")
    chain = fit_toxicity_chain(
        docs, training_labels(spark, data_dir), seeds=CATEGORY_SEEDS
    )
    scored = docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        chain.probabilities().alias("chances"),
    )
    return scored.select(
        "doc_id",
        "held_out",
        col("chances.toxic").alias("score"),
        (col("chances.toxic") > TOXICITY_THRESHOLD).alias("toxic"),
        *(col("chances")[category].alias(category) for category in CATEGORY_SEEDS),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed or blocked, based on its own URL or that of an alias."""
    return filter_urls(
        read_table(spark, data_dir, "pages"),
        create_literal_df(spark, URL_RULES, URL_RULE_SCHEMA),
    )
