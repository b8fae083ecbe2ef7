"""Tests for BPE encoding and decoding, using the tokenizers library as the reference."""

import hashlib
import os
import struct
import sys

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from revspine.llm import bpe, jobs
from revspine.llm.merges import Merges
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, stored
from tests.support import collect_sorted_rows

TOKENIZER_EDGE_CASES = [
    "It's what they'd've wanted, isn't it?! 'Tis ''s .'s",
    "<|startoftext|>glued<|endoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "ΟΔΥΣΣΕΥΣ İstanbul STRAẞE ǅ ﬁ Å Ω ÿ × ÷ ª µ",
    "3.14159 ½ ² 一二三 ́alone ạ̇ </w>",
    "aaaaaaa !!!!!!!!!!!!!!!!! ...... hahahahahaha",
]
TEXT_FRAGMENTS = st.sampled_from(
    [*"aeÉ'.!7 \n\xa0", "ll", "ing", "the", "'s", "<|endoftext|>"]
)


@pytest.fixture(scope="module")
def vocabulary():
    return jobs.load_default_vocabulary()


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def encode_with_library(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def test_encode_and_decode_match_reference_on_edge_cases(spark, vocabulary, library):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *TOKENIZER_EDGE_CASES]),
        (99, "twice"),
        (99, "twice"),
        (None, "no id"),
    ]
    encoded_df = bpe.encode(
        make_documents(spark, rows),
        vocabulary,
        keep=["doc_id", "token_ids"],
        chunk_bytes=500,
    )
    expected = [
        (doc_id, ids, library.decode(ids, skip_special_tokens=False))
        for (doc_id, _), ids in zip(
            rows, encode_with_library(library, [text for _, text in rows])
        )
    ]
    assert (
        collect_sorted_rows(
            encoded_df.withColumn("decoded", bpe.decoded("token_ids", vocabulary))
        )
        == expected
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS | st.text(max_size=3)).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encode_matches_reference_on_arbitrary_text(vocabulary, library, texts):
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_encode_matches_reference_on_all_unicode_planes_and_tokens(vocabulary, library):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 53),
        *range(0xE000, sys.maxunicode, 53),
    ]
    texts = [f"a{chr(code)}B." for code in code_points] + [
        token.removesuffix("</w>") for token in library.get_vocab()
    ]
    assert vocabulary.encode(pa.array(texts)).to_pylist() == encode_with_library(
        library, texts
    )


def test_decode_skips_unknown_token_ids(vocabulary):
    ids = pa.array([[320, -1, None, 10**6, 49407], None, []], pa.list_(pa.int32()))
    assert vocabulary.decode(ids).to_pylist() == ["a</w> <|endoftext|>", "", ""]


def test_merges_apply_by_rank_left_to_right_within_word_boundaries():
    merges = Merges([(1, 2, 10), (0, 0, 11), (0, 1, 12), (11, 11, 13)])
    tokens, offsets = merges.apply(
        np.array([0, 1, 2, 0, 0, 0, 0, 0, 0, 1]), np.array([0, 3, 3, 8, 9, 10])
    )
    assert (tokens.tolist(), offsets.tolist()) == (
        [0, 10, 13, 0, 0, 1],
        [0, 2, 2, 4, 5, 6],
    )


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="word ends"):
        bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    with pytest.raises(ValueError, match="before its rank"):
        Merges([(10, 0, 11), (0, 1, 10)])


def test_job_digests_match_reference(spark, small_dir, library):
    docs = stored(small_dir, "documents").to_pydict()
    expected = [
        (
            doc_id,
            len(ids),
            hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            hashlib.sha256(
                library.decode(ids, skip_special_tokens=False).encode()
            ).hexdigest(),
        )
        for doc_id, ids in zip(
            docs["doc_id"], encode_with_library(library, docs["text"])
        )
    ]
    assert collect_sorted_rows(jobs.tokenize_documents(spark, small_dir)) == sorted(
        expected
    )
