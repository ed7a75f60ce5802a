"""Integration tests that check the queries and pipeline against SQL or pure-Python references."""

import hashlib
import html
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_TEXTS, collect_by_id, documents, prose
from tests.sql_comparison import assert_matches_sql
from tillbook.llm import queries
from tillbook.queries.plain_sql import load_sql_statements
from tillbook.scratch import materialize

STATEMENTS = load_sql_statements(queries.SQL_FOLDER)


@pytest.fixture(scope="module")
def table(shop_data):
    return lambda name: pq.read_table(f"{shop_data}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def texts(table) -> dict[int, str]:
    return dict(
        sorted((row["doc_id"], row["text"] or "") for row in table("documents"))
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(spark, shop_data, name):
    assert_matches_sql(
        getattr(queries, name)(spark, shop_data), shop_data, STATEMENTS[name]
    )


def test_token_file_index(spark, shop_data, texts, plain_ids):
    expected, offset = [], 0
    for doc_id, text in texts.items():
        token_ids = np.array([*plain_ids(text)[:-1], 1], "<u4")
        expected.append((doc_id, offset, len(token_ids), zlib.crc32(token_ids)))
        offset += len(token_ids)
    assert sorted(queries.token_file_index(spark, shop_data).collect()) == expected


def test_page_articles(spark, shop_data, table):
    def extract_article(page_html: str) -> str:
        inner_html = re.search("(?s)<article>(.*)</article>", page_html)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    actual = collect_by_id(queries.page_articles(spark, shop_data), "page_id")
    assert {page_id: row.text for page_id, row in actual.items()} == {
        page["page_id"]: extract_article(page["html"]) for page in table("pages")
    }


def test_quality_on_held_out_labels(spark, data_root, tmp_path):
    labels = pq.read_table(data_root / "sf0.1" / "labels.parquet")
    pq.write_table(labels[::2], tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(
        data_root / "sf0.1" / "documents.parquet"
    )
    predictions = collect_by_id(queries.quality_grades(spark, str(tmp_path)))

    def compute_keep_rate(**label_filter) -> float:
        held_out = (
            row
            for row in labels[1::2].to_pylist()
            if label_filter.items() <= row.items()
        )
        return np.mean([predictions[row["doc_id"]].keep for row in held_out])

    assert compute_keep_rate(quality=1, toxic=0) > 0.98
    assert compute_keep_rate(quality=0) < 0.05
    assert compute_keep_rate(quality=1, toxic=1) < 0.05


def test_each_stage_processes_previous_stage_output(spark, shop_data, plain_ids):
    docs = queries.read_table(spark, shop_data, "documents")
    snapshots = [docs.collect()]
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, shop_data))
        snapshots.append(docs.collect())
    raw, filtered, exact_deduped, near_deduped, mixed, pieces = snapshots

    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )
    assert len(exact_deduped) == len(
        {re.sub(r"(?a)\s+", " ", row.text) for row in filtered}
    )
    assert 1 < max(Counter(mixed).values()) <= 3
    word_counts = [
        sum(len(row.text.split()) for row in rows) for rows in (near_deduped, mixed)
    ]
    assert word_counts[1] == pytest.approx(word_counts[0], rel=0.03)
    sorted_pieces = sorted(pieces, key=lambda row: (row.doc_id, row.copy, row.start))
    assert [token_id for row in sorted_pieces for token_id in row.ids] == [
        token_id for row in sorted(mixed) for token_id in plain_ids(row.text)
    ]


@pytest.mark.parametrize("n_rows", [0, 1000], ids=["empty", "odd"])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, tmp_path, n_rows):
    edge_case_texts = [*EDGE_CASE_TEXTS, prose(2, 50), prose(2, 50)]
    docs = documents(
        spark, edge_case_texts, [*range(len(EDGE_CASE_TEXTS)), 99, 99]
    ).limit(n_rows)
    docs.selectExpr("*", "string(NULL) AS source").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels_df = spark.createDataFrame(
        [(99, 1, 0), (4, None, None)], ["doc_id", "quality", "toxic"]
    )
    labels_df.limit(n_rows).write.parquet(f"{tmp_path}/labels.parquet")
    first_pieces = (
        corpus_pipeline.run(spark, str(tmp_path)).filter("start = 0").collect()
    )
    assert (
        sorted(row.doc_id for row in first_pieces) == [4, 6, 9, 10, 11, 12, 99][:n_rows]
    )
