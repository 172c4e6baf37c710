import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from morrow.llm import queries, queries_sql, search
from morrow.llm.bloom import BitSlicedSignatures
from morrow.llm.index_blocks import (
    TermFrequencies,
    IndexBlock,
    Bm25Params,
    Bm25Scorer,
    Vocabulary,
    build_block,
)
from morrow.llm.search import Query, TopKCollector, SearchIndex
from tests.compare import assert_same_rows, run_sql
from tests.frames import create_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    assign_doc_ids,
    odd_rows,
    generate_text,
    to_string_array,
    collect_sorted_tuples,
)


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def compute_expected_ranking(
    rows: list[tuple], items: list[tuple], k: int = 20
) -> list[tuple]:
    doc_stats = [
        (doc_id, terms, terms.total())
        for doc_id, text in rows
        if (terms := count_terms(text))
    ]
    doc_freqs = Counter(term for _, terms, _ in doc_stats for term in terms)
    num_docs = len(doc_stats)
    total_terms = sum(doc_length for *_, doc_length in doc_stats)

    def score_term(term: bytes, term_freq: int, doc_length: int) -> int:
        idf = math.floor(
            1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
        )
        length_norm = 12 * (75 + 25 * doc_length * num_docs // total_terms)
        return idf * (10**9 * term_freq // (1000 * term_freq + length_norm))

    ranked = []
    for item_id, text in items:
        query_terms = count_terms(text)
        scores = [
            (
                doc_id,
                sum(
                    query_terms[t] * score_term(t, terms[t], doc_length)
                    for t in query_terms.keys() & terms
                ),
            )
            for doc_id, terms, doc_length in doc_stats
        ]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        ranked += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(scores[:k], 1)
            if hit[1] > 0
        ]
    return sort_rows(ranked)


def create_queries_df(spark, items: list[tuple]):
    rows = [(item_id, text, 0, 0) for item_id, text in items]
    return create_df(spark, "item_id string, text string, query int, score int", rows)


def test_sample_corpus_matches_sql(spark, study_dir):
    expected = run_sql(queries_sql.BENCHMARK_NEIGHBOURS, study_dir)
    assert_same_rows(queries.benchmark_neighbours(spark, study_dir), expected)


def test_edge_cases_and_ties_across_multiple_blocks_and_passes(spark, monkeypatch):
    monkeypatch.setattr(search, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(search, "QUERY_BYTES", 10_000)
    monkeypatch.setattr(search, "_TASKS_PER_MERGE", 2)
    tied_rows = [
        (doc_id, "Tied tied, TIED! text") for doc_id in [None, *range(200, 100, -3)]
    ]
    rows = [
        *odd_rows(),
        *tied_rows,
        *enumerate((generate_text(n, 5 + n) for n in range(80)), 1000),
    ]
    items = [
        ("ties", "tied"),
        ("repeats", "short short text É"),
        ("twice", generate_text("twice", 30)),
        ("twice", generate_text("twice", 30)),
        (None, generate_text("nameless", 9)),
        ("long", generate_text("long", 3000)),
        ("absent", "é nowhere"),
        ("wordless", " ?! "),
        ("null", None),
    ]
    hits_df = SearchIndex.build(documents(spark, rows, partitions=5)).search(
        create_queries_df(spark, items)
    )
    assert collect_sorted_tuples(hits_df) == compute_expected_ranking(rows, items)


def test_searching_two_saved_indexes_matches_combined_corpus(spark, output):
    rows = assign_doc_ids([generate_text(n, 40) for n in range(60)])
    items = [("a", generate_text("a", 12))]
    for name, index_rows in {"old": rows[:45], "new": rows[45:]}.items():
        SearchIndex.build(documents(spark, index_rows), f"{output}/{name}")
    index = SearchIndex.load(spark, f"{output}/old", f"{output}/new")
    assert collect_sorted_tuples(
        index.search(create_queries_df(spark, items), k=3)
    ) == compute_expected_ranking(rows, items, 3)


def test_term_present_in_every_document_returns_no_hits(spark):
    index = SearchIndex.build(
        documents(spark, assign_doc_ids(["common"] * 600 + ["common rare"]))
    )
    hits_df = index.search(
        create_queries_df(spark, [("a", "common"), ("b", "rare common")])
    )
    assert collect_sorted_tuples(hits_df, "item_id", "rank", "doc_id") == [
        ("b", 1, 600)
    ]


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a"]), ([None, "?"], ["a"]), (["a"], [])]
)
def test_empty_corpus_or_queries(spark, texts, items):
    index = SearchIndex.build(documents(spark, assign_doc_ids(texts)))
    assert (
        collect_sorted_tuples(
            index.search(create_queries_df(spark, [(item, item) for item in items]))
        )
        == []
    )


def test_signatures_have_no_false_negatives_and_few_false_positives_at_any_set_size():
    random_bits = np.random.default_rng(0).bit_generator.random_raw
    sizes = [1, 700, 8, 9, 50_000]
    keys = random_bits(sum(sizes))
    set_ids = np.repeat(range(len(sizes)), sizes)
    signatures = BitSlicedSignatures.build(keys, np.array(sizes))
    member_matches, false_positives = (
        np.unpackbits(signatures.may_hold(probes), axis=1)[:, signatures.columns]
        for probes in (keys, random_bits(5000))
    )
    assert (
        member_matches[np.arange(len(keys)), set_ids].all()
        and false_positives.mean(axis=0).max() < 0.07
    )


def test_score_upper_bounds_are_valid_and_prune_most_documents(sample_rows):
    doc_ids, texts = zip(*sample_rows, strict=True)
    [row] = build_block(
        pa.record_batch({"doc_id": pa.array(doc_ids), "text": to_string_array(texts)})
    )
    scorer = Bm25Scorer(Bm25Params(), int(row["n_documents"]), int(row["n_terms"]))
    vocabulary = Vocabulary(row["vocabulary"])
    doc_indices = np.arange(scorer.documents)
    rescored_counts = []
    for text in texts[::50]:
        term_freqs = TermFrequencies.of(to_string_array([text[:200]]))
        weights = scorer.weights(
            vocabulary.holders[vocabulary.find(term_freqs.vocabulary)]
        )
        query = Query(
            0, term_freqs.term, term_freqs.keys(), weights * term_freqs.frequency
        )
        block = IndexBlock(row, term_freqs.vocabulary, scorer)
        collector = TopKCollector(query, 20)
        scores = block.scores(doc_indices, query.terms, query.weights)
        assert (block.upper_bounds(query.keys, query.weights) >= scores).all()
        collector.visit(block, np.column_stack([0 * doc_indices, doc_indices]))
        rescored_counts.append(collector.rescored)
    assert np.mean(rescored_counts) < 0.15 * scorer.documents
