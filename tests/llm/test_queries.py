"""Every operator and the pipeline on the sample tables, on odd rows and on empty tables."""

import re
from functools import partial

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from gridledger.llm import queries, statements
from gridledger.llm.fingerprints import fingerprint_of
from gridledger.llm.tables import read_corpus
from gridledger.scratch import materialize
from tests.llm import brute_force
from tests.llm.brute_force import sha256
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sample_rows
from tests.support import (
    assert_rows_equal,
    run_concurrently,
    physical_plan,
    sample_folder,
    to_sorted_tuples,
)

TABLES = ("documents", "benchmark", "labels", "pages", "conversations")


def chats(spark, folder):
    turns = read_corpus(spark, folder, "conversations")
    return queries.chat_round_trip(turns, queries.default_tokenizer())


QUERIES = [
    queries.near_duplicate_components,
    queries.document_quality,
    queries.benchmark_contamination,
    queries.repeated_line_removal,
    queries.spliced_fingerprints,
    queries.byte_bpe_round_trip,
    queries.credential_findings,
    chats,
]
ALL_QUERIES = [
    corpus_pipeline.run,
    *QUERIES,
    queries.word_piece_counts,
    queries.url_verdicts,
]


def run_queries(spark, folder, chosen):
    def rows_of(query):
        return to_sorted_tuples(query(spark, str(folder)))

    started = run_concurrently(
        **{query.__name__: partial(rows_of, query) for query in chosen}
    )
    return lambda query: started[query.__name__].result()


@pytest.fixture(scope="module")
def result(spark):
    return run_queries(spark, sample_folder("sf0.01"), QUERIES)


@pytest.fixture(scope="module")
def empty_result(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for file in (f"{name}.parquet" for name in TABLES):
        pq.write_table(
            pq.read_schema(sample_folder("sf0.001") / file).empty_table(), folder / file
        )
    return run_queries(spark, folder, ALL_QUERIES)


@pytest.fixture(scope="module")
def docs():
    return sample_rows("documents", "doc_id", "text")


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_empty_tables_give_no_rows(empty_result, query):
    assert empty_result(query) == []


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.benchmark_contamination, statements.BENCHMARK_CONTAMINATION_SQL),
        (queries.near_duplicate_components, statements.NEAR_DUPLICATE_COMPONENTS_SQL),
        (queries.repeated_line_removal, statements.REPEATED_LINE_REMOVAL_SQL),
    ],
    ids=["contamination", "near duplicates", "repeated lines"],
)
def test_query_matches_its_statement(result, query, sql):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(
                f"{sample_folder('sf0.01')}/{name}.parquet"
            ).create_view(name)
        expected = connection.execute(sql).fetchall()
    assert_rows_equal([row[: len(expected[0])] for row in result(query)], expected)


def test_quality_on_the_held_out_labels(result):
    labels = dict(sample_rows("labels", "doc_id", "quality"))
    unseen = [
        row for row in result(queries.document_quality) if row[1] and row[0] in labels
    ]
    for label in (0, 1):
        assert (
            np.mean([row[3] == label for row in unseen if labels[row[0]] == label])
            > 0.9
        )


def test_fingerprints(result, docs):
    rows = result(queries.spliced_fingerprints)
    ring = sorted(docs)
    for row, (doc_id, text), (_, donor) in zip(
        rows, ring, ring[-1:] + ring[:-1], strict=True
    ):
        edited = text[: len(text) - len(text) // 2] + donor[: len(text) // 2]
        prints = (fingerprint_of(each).hex() for each in (text, edited))
        assert row[:5] == (doc_id, len(text), sha256(edited), *prints)
    near_edited, near_next = np.mean([row[5:] for row in rows], axis=0)
    assert near_next < 0.05 and 0.3 < near_edited < 0.6


def test_chats(result):
    conversations = {}
    rows = sample_rows("conversations", "conv_id", "turn", "role", "text")
    for conv_id, _, *turn in sorted(rows):
        conversations.setdefault(conv_id, []).append(turn)
    for row, (conv_id, turns) in zip(result(chats), conversations.items(), strict=True):
        lines = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss = "".join(text for role, text in turns if role == "assistant")
        assert row[:5] == (conv_id, len(turns), sha256(lines), len(loss), sha256(loss))
        assert row[5] >= len(lines) + len("<turn></turn>") * len(turns)


def test_byte_bpe(result, docs, tokenizer):
    def digests(text):
        ids = tokenizer.encode(text).tolist()
        return len(ids), sha256(",".join(map(str, ids))), sha256(text)

    expected = [(doc_id, *digests(text)) for doc_id, text in docs]
    assert_rows_equal(result(queries.byte_bpe_round_trip), expected)


def test_credentials(result, docs):
    for row, (doc_id, text) in zip(
        result(queries.credential_findings), sorted(docs), strict=True
    ):
        spans = brute_force.find_standalone_secrets(text)
        counts = (
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        listed = [":".join(map(str, span)) for span in spans]
        assert row[:5] == (doc_id, *counts, sha256(",".join(listed)))
        assert set(listed) <= set(row[5].split(","))


@pytest.mark.parametrize(
    "query", [queries.repeated_line_removal, queries.credential_findings]
)
def test_no_python_runs_on_the_executors(spark, monkeypatch, query):
    plans, write = [], DataFrameWriter.parquet

    def noting(writer, *arguments, **options):
        plans.append(physical_plan(writer._df))
        write(writer, *arguments, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", noting)
    materialize(query(spark, str(sample_folder("sf0.001"))))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "".join(plans))


def test_each_stage_of_the_pipeline_acts_on_what_the_last_one_kept(spark):
    sample = partial(sample_rows, scale="sf0.001")
    table = documents(spark, sample("documents", "doc_id", "text") + EDGE_CASE_ROWS)
    table = table.selectExpr("*", "-1L AS n_chars")
    stages = []
    for _, stage in corpus_pipeline.STAGES:
        stages.append(table)
        table = materialize(stage(spark, table, str(sample_folder("sf0.001"))))
    assert all(each.dtypes == stages[0].dtypes for each in stages)
    assert stages[-1].where("NOT n_chars <=> length(text)").isEmpty()
    raw, good, trimmed, single, clean = (
        to_sorted_tuples(each, "doc_id", "text") for each in stages
    )

    labels = sample("labels", "doc_id", "quality")
    verdicts = [(doc_id in dict(good)) == label for doc_id, label in labels]
    assert set(good) < set(raw) and np.mean(verdicts) > 0.95
    lines = zip(good, brute_force.remove_repeated_lines(good))
    assert_rows_equal(
        trimmed, [(doc_id, text and kept) for (doc_id, text), (*_, kept) in lines]
    )

    groups = list(zip(trimmed, brute_force.near_duplicates(trimmed, width=5)))
    firsts = {row for row, (doc_id, size, first) in groups if size and doc_id == first}
    assert_rows_equal(
        single, [*firsts, *(row for row, (_, size, _) in groups if not size)]
    )

    report = brute_force.contamination(single, sample("benchmark", "item_id", "text"))
    assert_rows_equal(
        clean, [row for row, (_, _, hit, _) in zip(single, report) if not hit]
    )
    assert_rows_equal(
        to_sorted_tuples(table, "doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in clean],
    )
    assert len(clean) < len(single) < len(trimmed) and trimmed != good
