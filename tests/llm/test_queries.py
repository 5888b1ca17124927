"""Tests for the built-in corpus queries and the pipeline, on a full dataset and on empty tables."""

import html
import os
import re
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barloom.llm import queries, queries_sql
from barloom.llm.runtime import stored
from barloom.operators.sizing import settle
from tests.compare import assert_matches_sql, assert_rows
from tests.llm import (
    test_embeddings,
    test_jaccard,
    test_lines,
    test_mixing,
    test_packing,
)
from tests.llm.corpus import TEXT_SCHEMA, with_conflicting_columns

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
EXPECTED_SCHEMAS = {
    corpus_pipeline.run: PIECE_SCHEMA,
    queries.nearest_embeddings: "query_id bigint, rank int, vec_id bigint, score double",
    queries.unique_lines: "doc_id bigint, n_lines bigint, n_removed bigint, text string",
    queries.similar_documents: "doc_id bigint, class_id bigint, n_links bigint, kept boolean",
    queries.source_mix: "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    queries.document_toxicity: "doc_id bigint, held_out boolean, score double, predicted int",
    queries.repeated_passages: "doc_id bigint, n_words bigint, n_removed bigint, kept_sha256 string",
    queries.duplicate_embeddings: "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    queries.page_texts: "page_id bigint, url string, text string, n_chars bigint",
    queries.document_languages: "doc_id bigint, held_out boolean, lang_pred string, score double",
    queries.packed_sequences: PIECE_SCHEMA,
}


def _run_all_queries(spark, data_dir):
    """Return a future for each query. Run them concurrently, since each uses only one core on small data."""
    with ThreadPoolExecutor(6) as pool:
        return {
            query: pool.submit(lambda fn: stored(fn(spark, str(data_dir))), query)
            for query in EXPECTED_SCHEMAS
        }


@pytest.fixture(scope="module")
def folder(data_root):
    return data_root / "sf0.01"


@pytest.fixture(scope="module")
def result(spark, folder):
    futures = _run_all_queries(spark, folder)
    return lambda query: futures[query].result()


@pytest.fixture(scope="module")
def table(folder):
    """Return a function that reads selected columns of an input table as tuples."""

    def read_columns(name, *columns):
        return list(
            zip(
                *pq.read_table(folder / f"{name}.parquet")
                .select(columns)
                .to_pydict()
                .values()
            )
        )

    return read_columns


def _crc(doc_id):
    return zlib.crc32(str(doc_id).encode())


def test_queries_return_expected_schema_on_populated_and_empty_tables(
    spark, folder, result, tmp_path
):
    for name in ("documents", "labels", "embeddings", "pages"):
        pq.write_table(
            pq.read_table(folder / f"{name}.parquet").slice(0, 0),
            tmp_path / f"{name}.parquet",
        )
    for query, empty_future in _run_all_queries(spark, tmp_path).items():
        assert ", ".join(map(" ".join, result(query).dtypes)).startswith(
            EXPECTED_SCHEMAS[query]
        )
        assert (
            empty_future.result().dtypes == result(query).dtypes
            and empty_future.result().isEmpty()
        )


def test_language_accuracy_on_held_out_documents(result, table):
    labels = dict(table("documents", "doc_id", "lang"))
    rows = result(queries.document_languages).collect()
    assert_rows(
        [row[:2] for row in rows],
        [(doc_id, _crc(doc_id) % 3 == 1) for doc_id in labels],
    )
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.97
    )


def test_toxicity_f1_score_on_held_out_documents(spark, data_root):
    # The smaller datasets have too few toxic examples to learn each language's toxic vocabulary.
    data_dir = data_root / "sf0.1"
    labels = {
        row["doc_id"]: row["toxic"]
        for row in pq.read_table(data_dir / "labels.parquet").to_pylist()
    }
    rows = queries.document_toxicity(spark, str(data_dir)).collect()
    assert all(
        row.held_out == (_crc(row.doc_id) % 4 == 2)
        and row.predicted == (row.score >= 0.3)
        for row in rows
    )
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row.doc_id in labels
    )
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[1, 0] + confusion[0, 1])
        >= 0.85
    )


def test_packed_sequences_contain_all_tokens_with_little_padding(result, table):
    tokenizer_path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    rows = result(queries.packed_sequences).collect()
    pieces = test_packing.compute_expected_pieces(
        tokenizer_path, table("documents", "doc_id", "text"), 4096
    )
    assert_rows(
        [row[:5] for row in rows],
        [(*piece[:4], zlib.crc32(piece[4])) for piece in pieces],
    )
    assert (
        test_packing.assert_contiguous_sequences(rows, 4096)
        <= sum(row.length for row in rows) / 4096 + 2
    )


def test_similar_documents_match_brute_force(result, table):
    assert_rows(
        result(queries.similar_documents),
        test_jaccard.brute_force_jaccard_join(table("documents", "doc_id", "text")),
    )


def test_source_mix_meets_targets(result):
    test_mixing.assert_meets_targets(
        result(queries.source_mix).collect(), tolerance=0.02
    )


@pytest.mark.parametrize(
    "query", [queries.repeated_passages, queries.duplicate_embeddings]
)
def test_query_matches_reference_sql(result, folder, query):
    assert_matches_sql(
        result(query), getattr(queries_sql, query.__name__.upper()), folder
    )


def test_unique_lines_match_brute_force(spark, data_root):
    data_dir = data_root / "sf0.001"
    rows = [
        (row["doc_id"], row["text"])
        for row in pq.read_table(data_dir / "documents.parquet").to_pylist()
    ]
    assert_rows(
        queries.unique_lines(spark, str(data_dir)),
        test_lines.brute_force_line_dedup(rows),
    )


def test_nearest_embeddings_meet_recall_target(result, table):
    ids, vectors = zip(*table("embeddings", "vec_id", "embedding"))
    expected = list(
        test_embeddings.find_exact_neighbours(
            ids, np.array(vectors), [i for i in ids if i % 20 == 0], 20
        )
    )
    assert (
        test_embeddings.recall(result(queries.nearest_embeddings).collect(), expected)
        >= 0.95
    )


def test_page_texts_match_article_blocks(result, table):
    expected = []
    for page_id, url, page_html in table("pages", "page_id", "url", "html"):
        blocks = re.split(
            "</?p>|</?h1>",
            re.search("<article>(.*)</article>", page_html, re.DOTALL)[1],
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<br?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_rows(result(queries.page_texts), expected)


def test_each_pipeline_stage_processes_previous_stage_output(
    spark, frame, folder, table
):
    docs = spark.read.parquet(str(folder / "documents.parquet"))
    # Add two texts that differ only in line breaks, and rows that cover nulls in every column.
    words = [f"w{i}" for i in range(60)]
    edge_cases = [
        (9001, " ".join(words), None, None, None),
        (9002, "\n".join(words), "en", "src0", 1),
    ]
    edge_cases += [
        (9003, None, None, None, None),
        (9004, "", "en", "src1", 0),
        (None, "the and", "en", "src1", 7),
        edge_cases[0],
    ]
    docs = with_conflicting_columns(docs.union(frame(docs.schema.toDDL(), edge_cases)))
    columns, outputs = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = stored(stage(spark, docs, str(folder)))
        outputs[name] = docs.collect()
    ids = {name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()}

    dropped = Counter(
        toxic
        for doc_id, toxic in table("labels", "doc_id", "toxic")
        if doc_id not in ids["toxicity"]
    )
    label_counts = Counter(toxic for (toxic,) in table("labels", "toxic"))
    assert dropped[1] >= 0.7 * label_counts[1] and dropped[0] <= 0.02 * label_counts[0]
    lines = [
        line
        for row in outputs["line_dedup"]
        if row.text
        for line in row.text.split("\n")
        if re.search(r"\w", line)
    ]
    assert len(lines) == len(set(lines)) and all(
        row.n_chars == len(row.text) for row in outputs["line_dedup"] if row.text
    )
    assert (
        ids["toxicity"]
        > ids["line_dedup"]
        > ids["jaccard_join"]
        >= Counter([9001, 9003, 9004, None])
    )
    assert 9002 in ids["line_dedup"] and 9002 not in ids["jaccard_join"]
    n_words = {
        name: sum(len((row.text or "").split()) for row in outputs[name])
        for name in list(outputs)[:-1]
    }
    assert n_words["source_mixing"] == pytest.approx(
        1.5 * n_words["jaccard_join"], rel=0.01
    )
    assert ids["source_mixing"].keys() <= ids["jaccard_join"].keys()
    assert (
        Counter(row.doc_id for row in outputs["best_fit_packing"] if row.piece == 0)
        == ids["source_mixing"]
    )
    test_packing.assert_contiguous_sequences(outputs["best_fit_packing"], 4096)


def test_line_dedup_size_estimates_stay_bounded_on_near_duplicate_chain(
    spark, frame, monkeypatch
):
    estimate_bit_lengths = []

    def settle_spy(df, *args):
        estimate_bit_lengths.append(
            df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes().bit_length()
        )
        return settle(df, *args)

    monkeypatch.setattr("barloom.llm.components.settle", settle_spy)
    # Adjacent lines are two edits apart; all other pairs exceed the edit distance threshold.
    rows = [
        (start, " ".join(f"w{start + offset}" for offset in range(10)))
        for start in range(200)
    ]
    assert_rows(
        corpus_pipeline.remove_repeated_lines(spark, frame(TEXT_SCHEMA, rows), ""),
        rows[:1],
    )
    assert max(estimate_bit_lengths) < 1000
