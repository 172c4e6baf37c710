import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from morrow.llm import queries
from morrow.llm.arrays import unpack_bytes
from morrow.llm.bpe import Tokenizer, decode_documents, encode_documents
from morrow.llm.perfect_hash import MinimalPerfectHash
from morrow.llm.pretokens import PATTERN, PreTokenizer
from tests.llm.brute_force import sha256
from tests.llm.corpora import (
    documents,
    sort_rows,
    odd_rows,
    to_string_array,
    collect_sorted_tuples,
)

EDGE_CASE_TEXTS = st.lists(
    st.text(" \n\t\x1c\x85\xa0　'strevmldS1٣.é語😀\0", max_size=14), max_size=5
)
SPLITTER = PreTokenizer()


def test_sample_corpus_matches_tiktoken(
    spark, study_dir, sample_rows, library_encoding
):
    expected = []
    for doc_id, text in sample_rows:
        token_ids = np.array(library_encoding.encode_ordinary(text), "<u4")
        expected.append(
            (doc_id, len(token_ids), sha256(token_ids.tobytes()), sha256(text))
        )
    assert collect_sorted_tuples(
        queries.token_round_trip(spark, study_dir)
    ) == sort_rows(expected)


@pytest.mark.parametrize("rows", [odd_rows, list])
def test_round_trips_edge_cases_and_empty_input(
    spark, tokenizer, library_encoding, rows
):
    result_df = decode_documents(
        encode_documents(documents(spark, rows()), tokenizer), tokenizer
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        (doc_id, library_encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows()
    )


@settings(max_examples=500, deadline=None)
@given(EDGE_CASE_TEXTS)
def test_pretokenizer_matches_regex(texts):
    data, offsets = unpack_bytes(to_string_array(texts))
    pretokens = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(SPLITTER(data, offsets))
    ]
    assert pretokens == [
        pretoken for text in texts for pretoken in regex.findall(PATTERN, text)
    ]


@settings(deadline=None)
@given(EDGE_CASE_TEXTS | st.lists(st.text(), max_size=4))
def test_arbitrary_text_encoding_matches_tiktoken(tokenizer, library_encoding, texts):
    token_ids = tokenizer.encode(to_string_array(texts))
    assert token_ids.to_pylist() == [
        library_encoding.encode_ordinary(text) for text in texts
    ]
    assert tokenizer.decode(token_ids).to_pylist() == [text.encode() for text in texts]


def test_unicode_character_classes_match_tiktoken(tokenizer, library_encoding):
    code_points = [
        *range(0xD800),
        *range(0xE000, 0x20000),
        *range(0x20000, sys.maxunicode, 97),
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert tokenizer.encode(to_string_array([text])).to_pylist() == [
        library_encoding.encode_ordinary(text)
    ]


def test_pretokens_of_any_length_are_merged_leftmost_first(tokenizer, library_encoding):
    texts = [unit * count for unit in ("a", "-", "zq") for count in range(70)]
    texts.append("a" * 20_001 + "ab" * 5000)
    expected = [library_encoding.encode_ordinary(text) for text in texts]
    assert tokenizer.encode(to_string_array(texts)).to_pylist() == expected


def test_rejects_unknown_token_ids_and_incomplete_vocabularies(tokenizer):
    assert tokenizer.decode(pa.array([None], pa.list_(pa.int32()))).to_pylist() == [b""]
    with pytest.raises(ValueError):
        tokenizer.decode(pa.array([[tokenizer.size]]))
    with pytest.raises(ValueError):
        Tokenizer({b"a": 0})


@pytest.mark.parametrize("size", [1, 2, 10_000])
def test_hash_is_minimal_and_perfect(size):
    keys, unknown_keys = np.random.default_rng(size).bit_generator.random_raw((2, size))
    perfect_hash = MinimalPerfectHash(keys)
    assert sorted(perfect_hash(keys)) == list(range(size))
    assert set(perfect_hash(unknown_keys)) <= set(range(size))
