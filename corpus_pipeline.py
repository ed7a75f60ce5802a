"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory. All
but the last return rows of ``docs`` with the input schema unchanged, regardless of column names.

The quality stage drops rows with a null id or with null or blank text, and the exact deduplication
stage removes duplicate rows. A null source is treated as a separate source. Texts are never
truncated, ties are broken by the smallest id, and empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm import queries
from tillbook.llm.exact_dedup import drop_exact_duplicates
from tillbook.llm.jaccard_join import drop_near_duplicates
from tillbook.llm.mixing import apply_mix, plan_mix
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality import filter_by_quality
from tillbook.llm.tasks import LARGE_ROW_PARQUET_OPTIONS
from tillbook.llm.tokens import TextEncoder, resolve_vocabulary_path
from tillbook.scratch import new_scratch_path, temporary_steps, write_and_read
from tillbook.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the dataset's labels and keep the documents it classifies as good."""
    model = queries.train_quality_model(spark, sf_dir)
    return filter_by_quality(docs, model, queries.GOOD, queries.MIN_PROBABILITY)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by whitespace-normalized text, keeping the smallest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster near-duplicates by five-word shingle similarity and keep the smallest id per cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Repeated rows keep their id."""
    return apply_mix(docs, plan_mix(docs, queries.SOURCE_WEIGHTS))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all documents. Return one row per document piece, with its token ids."""
    encoder = TextEncoder(
        spark,
        resolve_vocabulary_path(queries.VOCABULARY_FILENAME),
        queries.PACKING_END_ID,
    )
    return pack_documents(docs, encoder)


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("mix", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the dataset's ``documents`` table and return the packed pieces.

    Each stage's output is written to ``output_dir/<stage name>``, after which its intermediate
    results are deleted. ``output_dir`` must be a new directory and defaults to a path under the
    shared scratch directory.
    """
    output_root = output_dir or new_scratch_path(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with temporary_steps(spark):
            docs = write_and_read(
                stage(spark, docs, sf_dir),
                f"{output_root}/{name}",
                LARGE_ROW_PARQUET_OPTIONS,
            )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="new folder for the result of each stage")
    args = parser.parse_args()
    run(build_session(), args.data_dir, args.output_dir)
