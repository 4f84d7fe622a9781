"""Tests for the built-in queries and the pipeline on the sample corpus and edge-case tables."""

import random
from pathlib import Path

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import EDGE_CASE_TEXTS, replace_random_words, table, random_words
from txwatch.llm import queries, specifications
from txwatch.llm.corpus import TABLES, read_table

EDGE_CASE_DOCUMENTS = [
    (number, text, "en", "web", None) for number, text in enumerate(EDGE_CASE_TEXTS)
] * 2
EDGE_CASE_DOCUMENTS += [
    (None, None, None, None, None),
    (None, "no id", "en", "web", 5),
    (99, "no source", None, None, 9),
]
N_IDS = len(EDGE_CASE_TEXTS) + 1
# Number of rows or distinct ids each query should return for the edge-case tables.
EXPECTED_ROW_COUNTS = {
    queries.stored_token_ids: len(EDGE_CASE_DOCUMENTS) - 2,
    queries.line_quality: len(EDGE_CASE_DOCUMENTS),
    queries.source_schedule: N_IDS,
    queries.near_duplicate_groups: N_IDS,
    queries.url_verdicts: 4,
    queries.nearest_vectors: 1,
    queries.document_languages: len(EDGE_CASE_DOCUMENTS),
    queries.toxicity_scores: len(EDGE_CASE_DOCUMENTS),
    queries.word_piece_counts: len(EDGE_CASE_DOCUMENTS),
    queries.benchmark_contamination: len(EDGE_CASE_DOCUMENTS),
}


def write_corpus(spark, corpus_dir: Path, **tables: list[tuple]) -> str:
    for name, schema in TABLES.items():
        table(spark, tables.get(name, []), schema).coalesce(2).write.parquet(
            str(corpus_dir / f"{name}.parquet")
        )
    return str(corpus_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(spark, tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    return write_corpus(
        spark,
        tmp_path_factory.mktemp("odd"),
        documents=EDGE_CASE_DOCUMENTS,
        labels=[(doc_id, doc_id % 2, doc_id % 2) for doc_id in range(12)]
        + [(3, 0, 0), (4, None, None), (None, 1, 1)],
        benchmark=[(1, None), (2, ""), (None, "no id")],
        pages=[
            (1, None, None),
            (2, "", ""),
            (2, "", ""),
            (None, "http://example.org/", None),
        ],
        embeddings=[(0, [1.0]), (0, [1.0]), (1, []), (50, None), (None, [1.0])],
    )


@pytest.mark.parametrize(
    "query",
    [*EXPECTED_ROW_COUNTS, corpus_pipeline.run],
    ids=lambda query: query.__name__,
)
def test_empty_input_returns_empty_result(spark, empty_corpus, query):
    assert query(spark, empty_corpus).collect() == []


@pytest.mark.parametrize("query", EXPECTED_ROW_COUNTS, ids=lambda query: query.__name__)
def test_edge_case_input_returns_expected_row_count(spark, odd_corpus, query):
    rows = [row.asDict() for row in query(spark, odd_corpus).collect()]
    assert sum(not row.get("doc_offset") for row in rows) == EXPECTED_ROW_COUNTS[query]
    assert all(0 <= row.get("score", 0) <= 1 for row in rows)


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_cases_and_column_name_collisions(spark, odd_corpus, stage):
    internal_columns = "score found copies kept whole leader component_id slot size start seed part ids".split()
    docs = read_table(spark, odd_corpus, "documents").withColumns(
        {name: F.lit("mine") for name in internal_columns}
    )
    result_df = stage(spark, docs, odd_corpus)
    rows = result_df.collect()
    assert len({row.doc_id for row in rows}) > 1
    if stage is not corpus_pipeline.write_token_ids:
        assert result_df.columns == docs.columns
        assert set(rows) <= set(docs.collect())


@pytest.mark.parametrize(
    "query, name, right",
    [
        (queries.line_quality, "labels", "predicted = quality"),
        (queries.toxicity_scores, "labels", "predicted = toxic"),
        (queries.document_languages, "documents", "lang_pred = lang"),
    ],
    ids=["quality", "toxicity", "language"],
)
def test_held_out_accuracy_on_sample_corpus(spark, data_dir, query, name, right):
    sf_dir = str(data_dir / "sf0.1")
    predictions_df = (
        query(spark, sf_dir)
        .where("held_out")
        .join(read_table(spark, sf_dir, name), "doc_id")
    )
    assert predictions_df.agg(F.avg(F.expr(right).cast("int"))).first()[0] > 0.98


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.near_duplicate_groups, specifications.NEAR_DUPLICATE_GROUPS_SQL),
        (queries.nearest_vectors, specifications.NEAREST_VECTORS_SQL),
    ],
    ids=["near duplicates", "nearest vectors"],
)
def test_query_matches_reference_sql_on_sample_corpus(
    spark, data_dir, query, statement
):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir / 'sf0.01' / name}.parquet'"
            )
        expected = conn.sql(statement).fetchall()
    assert sorted(
        map(tuple, query(spark, str(data_dir / "sf0.01")).collect())
    ) == sorted(expected)


def test_pipeline_drops_bad_documents_and_stores_the_rest_interleaved(spark, tmp_path):
    rng = random.Random(15)
    # Each clean text fills one mixing block, and ids are assigned to one source first, then the other.
    clean_texts = [" ".join(random_words(rng, 2_000))[:8191] for _ in range(20)]
    question = " ".join(random_words(rng, 30))
    bad_texts = [" ".join(random_words(rng, 40) + ["vrax"]) for _ in range(10)]
    bad_texts += [
        clean_texts[0],
        " ".join(replace_random_words(rng, clean_texts[1].split(), 5)),
        " ".join([*random_words(rng, 90), question]),
    ]
    corpus_dir = write_corpus(
        spark,
        tmp_path,
        documents=[
            (n, text, "en", "ab"[n >= 10], len(text))
            for n, text in enumerate(clean_texts + bad_texts)
        ],
        labels=[(n, 1, int(n >= 20)) for n in range(27)],
        benchmark=[(0, question)],
    )
    stored_rows = corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect()
    assert sorted(row.doc_id for row in stored_rows) == list(range(20))
    assert [row.doc_id >= 10 for row in stored_rows] == [False, True] * 10
    assert [row.start for row in stored_rows] == [0] + [
        row.start + row.n_tokens for row in stored_rows[:-1]
    ]
