"""Test the queries and the corpus pipeline on sample and empty tables."""

import hashlib
import html
import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from cellmart.llm import queries
from tests.llm.test_sentence_pieces import REFERENCE_TOKENIZER
from tests.support import assert_same_rows

TABLES = ("documents", "labels", "benchmark", "pages", "embeddings", "conversations")


def conversation_digests(spark, data_dir):
    return queries.compute_conversation_digests(
        queries.read_table(spark, data_dir, "conversations")
    )


QUERIES = (
    corpus_pipeline.run,
    queries.toxicity_scores,
    queries.simhash_components,
    queries.benchmark_passages,
    queries.shard_manifest,
    queries.archived_pages,
    conversation_digests,
    queries.embedding_neighbours,
    queries.language_model_scores,
    queries.page_texts,
    queries.token_digests,
)


def run_all(spark, data_dir):
    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {
            q: pool.submit(lambda q=q: q(spark, data_dir).toPandas()) for q in QUERIES
        }
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def result(spark, sample_dir):
    return run_all(spark, sample_dir)


@pytest.fixture(scope="module")
def empty_result(spark, sample_dir, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name in TABLES:
        schema = pq.read_schema(f"{sample_dir}/{name}.parquet")
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return run_all(spark, str(data_dir))


@pytest.fixture(scope="module")
def table(sample_dir):
    return {name: pd.read_parquet(f"{sample_dir}/{name}.parquet") for name in TABLES}


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result_with_same_columns(
    result, empty_result, query
):
    assert empty_result(query).empty and not result(query).empty
    assert list(empty_result(query)) == list(result(query))


def test_toxicity_f1_on_held_out_documents(result, table):
    held_out = result(queries.toxicity_scores).merge(table["labels"]).query("held_out")
    true_positives = (held_out.predicted & held_out.toxic).sum()
    assert (
        2 * true_positives / (held_out.predicted.sum() + held_out.toxic.sum()) >= 0.75
    )


def test_finds_all_verbatim_benchmark_items(result, table):
    matches = result(queries.benchmark_passages)
    verbatim_pairs = {
        (document.doc_id, item.item_id)
        for item in table["benchmark"].itertuples()
        for document in table["documents"].itertuples()
        if item.text in document.text
    }
    assert verbatim_pairs <= set(zip(matches.doc_id, matches.item_id, strict=True))
    assert len(matches) <= 1.1 * len(verbatim_pairs)


def test_archived_pages_match_reference_sql(spark, table, tmp_path):
    duplicates = table["pages"].head(60).eval("page_id = -1 - page_id")
    pd.concat([table["pages"], duplicates], ignore_index=True).to_parquet(
        tmp_path / "pages.parquet"
    )
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet'")
        expected = connection.sql(queries.ARCHIVED_PAGES_SQL).to_arrow_table()
    assert "revisit" in expected["record_type"].to_pylist()
    assert_same_rows(queries.archived_pages(spark, str(tmp_path)), expected)


def test_nearest_neighbour_recall(result, table):
    ids = table["embeddings"].vec_id.to_numpy()
    vectors = np.stack(table["embeddings"].embedding)
    expected = {
        (ids[query_idx], ids[neighbour_idx])
        for query_idx in np.flatnonzero(ids % 100 == 0)
        for neighbour_idx in np.linalg.norm(
            vectors - vectors[query_idx], axis=1
        ).argsort()[1:11]
    }
    actual = result(queries.embedding_neighbours)
    assert len(
        expected & set(zip(actual.query_id, actual.vec_id, strict=True))
    ) >= 0.9 * len(expected)


def test_language_model_beats_unigram_baseline_on_held_out_texts(result):
    held_out = result(queries.language_model_scores).query("held_out")
    assert held_out.base_score.sum() < held_out.score.sum() < 0


def test_page_text_matches_article_content(result, table):
    for page in (
        result(queries.page_texts).merge(table["pages"], how="outer").itertuples()
    ):
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        lines = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        assert page.text == "\n".join(filter(None, lines)) and page.n_chars == len(
            page.text
        )


def test_token_digests_match_reference_tokenizer(result, table):
    for row in (
        result(queries.token_digests)
        .merge(table["documents"], how="outer")
        .itertuples()
    ):
        ids = REFERENCE_TOKENIZER.encode(row.text, add_eos=True)
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        )
        assert (
            row.decoded_sha256
            == hashlib.sha256(REFERENCE_TOKENIZER.decode(ids).encode()).hexdigest()
        )


def test_pipeline_keeps_only_clean_deduplicated_documents(result):
    non_toxic = result(queries.toxicity_scores).query("predicted == 0")
    components = (
        result(queries.simhash_components).merge(non_toxic).groupby("component_id")
    )
    expected = set(components.doc_id.min()) - set(
        result(queries.benchmark_passages).doc_id
    )
    assert sorted(result(corpus_pipeline.run).doc_id) == sorted(expected)
