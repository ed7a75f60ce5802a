"""Queries that run each corpus operator on a full dataset table with production settings."""

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.exact_dedup import find_exact_duplicates
from tillbook.llm.html_extraction import extract_main_text
from tillbook.llm.jaccard_join import find_similar_components
from tillbook.llm.mixing import plan_mix
from tillbook.llm.packing import pack_documents
from tillbook.llm.quality import QualityModel, fit_quality_model, score_quality
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokens import TextEncoder, resolve_vocabulary_path
from tillbook.llm.vector_search import top_inner_products
from tillbook.scratch import new_scratch_path

# Plain SQL reference implementations of some of the queries, used by the tests.
SQL_FOLDER = Path(__file__).parent / "sql"

VOCABULARY_FILENAME = "word_bpe_49k.json"
FILE_END_ID = 1
PACKING_END_ID = 2
SOURCE_WEIGHTS = (5, 2, 1)
TOXIC, JUNK, GOOD = 0, 1, 2
MIN_PROBABILITY = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the dataset directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical document and size of each document's exact-duplicate group."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of up to 4,096 tokens."""
    encoder = TextEncoder(
        spark, resolve_vocabulary_path(VOCABULARY_FILENAME), PACKING_END_ID
    )
    return pack_documents(read_table(spark, data_dir, "documents"), encoder).drop("ids")


def token_file_index(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the corpus as token files and read back each document's location and checksum."""
    path = output_dir or new_scratch_path(spark, "tokens")
    encoder = TextEncoder(
        spark, resolve_vocabulary_path(VOCABULARY_FILENAME), FILE_END_ID
    )
    write_token_files(read_table(spark, data_dir, "documents"), encoder, path)
    return read_token_files(spark, path).drop("ids")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words sampled per document for a corpus-sized mix capped at three epochs."""
    return plan_mix(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at Jaccard >= 0.8 on five-word shingles."""
    return find_similar_components(read_table(spark, data_dir, "documents"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbors by inner product for vectors whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, k=5)


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Train a model on the ``labels`` table with three grades: toxic, harmless junk, and good.

    Toxic is the lowest grade because only at an end of the scale does each additional abusive word
    count in full.
    """
    grade = (
        F.when(F.col("toxic") == 1, TOXIC)
        .when(F.col("quality") == 0, JUNK)
        .when(F.col("quality") == 1, GOOD)
    )
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return fit_quality_model(read_table(spark, data_dir, "documents"), ratings)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being good, and ``keep`` flag."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_quality(docs, train_quality_model(spark, data_dir), min_grade=GOOD)
    return scores.withColumn("keep", F.col("tail_probability") >= MIN_PROBABILITY)
