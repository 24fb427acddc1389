"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing
``documents.parquet`` and ``benchmark.parquet``. Every stage except the last preserves its input
columns, regardless of their names. Empty input produces empty output.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from varve.llm.decontamination import drop_contaminated
from varve.llm.line_dedup import drop_repeated_chunks
from varve.llm.quality import drop_low_quality
from varve.llm.queries import encode_with_digests, read_table
from varve.llm.simhash import drop_near_duplicates
from varve.session import start_session
from varve.sources.workspace import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule, including those with null or empty text."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate chunks of lines, drop documents left empty, and update ``n_chars``."""
    deduplicated_df = drop_repeated_chunks(docs)
    if "n_chars" not in docs.columns:
        return deduplicated_df
    return deduplicated_df.withColumn("n_chars", F.length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, the one with the lowest id, per cluster of exact or near-duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the benchmark."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids plus digests of the ids and decoded text. Null text yields no tokens."""
    return encode_with_digests(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results to shared storage."""
    docs = read_table(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    for _, stage in cleaning_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main() -> None:
    """Run the pipeline from the command line or from ``spark-submit``."""
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("out", help="a new folder for the token ids")
    args = parser.parse_args()
    run(start_session(), args.corpus).write.parquet(args.out)


if __name__ == "__main__":
    main()
