"""Pipeline that turns raw documents into packed training sequences.

Filters out toxic and low-quality documents, removes near duplicates, mixes sources by weight and packs the result.
Each stage takes a Spark session, the previous stage's output and the data directory, from which the classifiers
read their training labels.
"""

from pyspark.sql import DataFrame, SparkSession

from caudal.llm.mixing import assign_cyclic_weights, mix_sources
from caudal.llm.near_duplicates import drop_near_duplicates
from caudal.llm.packing import pack_documents
from caudal.llm.quality import fit_quality_model
from caudal.llm.queries import (
    PACKED_END_ID,
    QUALITY_THRESHOLD,
    SOURCE_WEIGHTS,
    TOKENIZER_FILE,
    TOXICITY_THRESHOLD,
    read_table,
    training_labels,
)
from caudal.llm.tokenizing import Vocabulary
from caudal.llm.toxicity import CATEGORY_SEEDS, fit_toxicity_chain
from caudal.storage.workspace import Scratch


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the classifier chain flags as toxic. Null text is scored as an empty string.

    Rows and columns are otherwise unchanged. If no document is labeled, all are kept.
    """
    chain = fit_toxicity_chain(
        docs, training_labels(spark, sf_dir), seeds=CATEGORY_SEEDS
    )
    return docs.filter(chain.probabilities()["toxic"] <= TOXICITY_THRESHOLD)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. Null text is scored as an empty string.

    Rows and columns are otherwise unchanged. If no document is labeled, all are kept.
    """
    model = fit_quality_model(docs, training_labels(spark, sf_dir))
    return docs.filter(model.score() >= QUALITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each near-duplicate cluster (five-word shingles, Jaccard similarity >= 0.8).

    Rows with no words or a null ID are all kept. Rows that share an ID are deduplicated to one.
    """
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight and return them in mixture order, each zero to three times.

    A null source is treated as its own source. Documents with no words are never sampled.
    """
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS)).documents(
        docs
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into sequences with power-of-two lengths. Null text yields only the EOS token."""
    return pack_documents(docs, Vocabulary(spark, TOKENIZER_FILE, PACKED_END_ID))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequences. Empty input yields no rows.

    Each stage's output is written to the shared directory as Parquet and released once the next stage's is written.
    """
    docs = read_table(spark, sf_dir, "documents")
    with Scratch() as scratch:
        for stage_index, (_, stage) in enumerate(STAGES):
            output_df = scratch.store(stage(spark, docs, sf_dir))
            if stage_index:
                scratch.release(docs)
            docs = output_df
        return scratch.keep(docs)
