"""Four-stage pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage.
Every stage except the last preserves the ``documents`` schema.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from orderlake.llm.jaccard import drop_near_duplicates
from orderlake.llm.language import filter_known_languages, train_language_model
from orderlake.llm.linking import SimilarityConfig
from orderlake.llm.queries import tokenize_and_pack
from orderlake.llm.repeats import remove_repeats
from orderlake.session import build_session
from orderlake.sources.datasets import read_table
from orderlake.sources.scratch import scratch_folder

# A 50-word passage is rarely shorter than this, while most boilerplate phrases and single lines are.
PASSAGE_BYTES = 200


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language identifier on the labelled documents and drop those in unknown languages.

    Documents whose text is null or has no letters are dropped. Unlabelled documents can still pass.
    """
    return filter_known_languages(docs, train_language_model(docs))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, threshold=0.8))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every passage that occurs more than once and drop documents left empty."""
    return remove_repeats(docs, PASSAGE_BYTES).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Null text is treated as empty."""
    return tokenize_and_pack(docs)


PIPELINE_STAGES = [
    ("language_id", filter_languages),
    ("jaccard_join", drop_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on a dataset's documents and return the final stage's output.

    Each stage writes Parquet to a new ``<output_dir>/<stage name>`` directory, which the next stage
    reads. ``output_dir`` defaults to a scratch directory. The packing layout refers to the text
    written by the third stage.
    """
    output_dir = output_dir or scratch_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{output_dir}/{name}")
        docs = spark.read.parquet(f"{output_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("dataset", help="a folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.dataset, arguments.output)
