import hashlib
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from nextshelf.llm import jobs, segments
from nextshelf.llm.piece_codec import SentencePieceCodec
from nextshelf.llm.segments import resolve_tokenizer_path
from nextshelf.llm.token_counts import TokenCounter
from tests.llm.samples import (
    assert_extra_columns_preserved,
    row_multiset,
    create_documents_df,
    edge_case_rows,
    with_conflicting_columns,
)

FRAGMENTS = [
    *" \n\t\r\x00\xa0 ́▁Σİa.'1",
    "  ",
    "the",
    "'ll",
    "aaa",
    "<|endoftext|>",
    "<s>",
]
TEXTS = st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=4), max_size=25).map(
    "".join
)
IDS = st.lists(
    st.integers(0, 300) | st.integers(0, 31_999) | st.sampled_from([1, 28_705])
)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def codec():
    return SentencePieceCodec(resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def pieces():
    return SentencePieceProcessor(
        model_file=str(resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE))
    )


@pytest.fixture(scope="module", params=[jobs.BPE_VOCABULARY_FILE, "byte_bpe_50k.json"])
def counters(request):
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(request.param)))

    def reference_count(text):
        return len(tokenizer.encode(text or "", add_special_tokens=False))

    return TokenCounter(resolve_tokenizer_path(request.param)), reference_count


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_encoding_matches_sentencepiece(codec, pieces, texts):
    assert codec.encode_batch(pa.array(texts)).to_pylist() == pieces.encode(texts)


@settings(deadline=None, max_examples=200)
@given(st.lists(IDS, min_size=1, max_size=5))
def test_decoding_matches_sentencepiece(codec, pieces, token_id_lists):
    decoded = codec.decode_batch(pa.array(token_id_lists, pa.list_(pa.int32())))
    assert decoded.to_pylist() == [pieces.decode(ids) for ids in token_id_lists]


def test_tied_scores_merge_leftmost_pair_first(codec, pieces):
    texts = [" " * length + "x" for length in range(70)]
    assert codec.encode_batch(pa.array(texts)).to_pylist() == pieces.encode(texts)


def test_raises_on_mismatch_with_sentencepiece():
    codec = SentencePieceCodec(resolve_tokenizer_path(jobs.SENTENCEPIECE_MODEL_FILE))
    del codec._costs[" of"]
    with pytest.raises(ValueError, match="differs"):
        codec.encode_batch(pa.array(["out of"]))


def test_codec_handles_edge_case_rows(spark, codec, pieces):
    result = codec.decode(
        codec.encode(
            with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
        )
    ).collect()
    assert row_multiset(result, "doc_id", "text") == Counter(edge_case_rows())
    for row in result:
        ids = pieces.encode(row.text or "")
        assert (row.token_ids, row.n_tokens, row.decoded) == (
            ids,
            len(ids),
            pieces.decode(ids),
        )
    assert_extra_columns_preserved(result, ["n_tokens"])


def test_decoding_ignores_null_token_ids(spark, codec):
    token_ids_df = spark.createDataFrame(
        [(None,), ([None, 272],)], "token_ids array<bigint>"
    )
    assert [row.decoded for row in codec.decode(token_ids_df).collect()] == ["", "the"]


@settings(deadline=None, max_examples=200)
@given(st.lists(TEXTS, min_size=1, max_size=5))
def test_token_counts_match_reference_tokenizer(counters, texts):
    counter, reference_count = counters
    assert counter.count_batch(pa.array(texts)).tolist() == list(
        map(reference_count, texts)
    )


def test_token_counts_for_overlapping_pairs_and_very_long_word(counters, monkeypatch):
    counter, reference_count = counters
    monkeypatch.setattr(segments, "MEMO_BYTES", 100)
    texts = [unit * length for unit in ("a", "ha", "!", "ooh") for length in range(40)]
    texts.append("".join(random.Random(1).choices("abcdefghilmnorstu", k=30_000)))
    for _ in range(2):
        assert counter.count_batch(pa.array(texts)).tolist() == list(
            map(reference_count, texts)
        )


def test_token_counts_for_edge_case_rows(spark, counters):
    counter, reference_count = counters
    result = counter.count(
        with_conflicting_columns(create_documents_df(spark, edge_case_rows()))
    ).collect()
    assert row_multiset(result, "doc_id", "n_tokens") == Counter(
        (i, reference_count(t)) for i, t in edge_case_rows()
    )
    assert_extra_columns_preserved(result, ["n_tokens"])


def test_empty_table(spark, codec, counters):
    assert codec.round_trip(create_documents_df(spark, [])).collect() == []
    assert counters[0].count(create_documents_df(spark, [])).collect() == []


def test_jobs_match_reference_tokenizers(spark, small_dir, pieces):
    docs = pq.read_table(f"{small_dir}/documents.parquet").to_pylist()
    texts = {doc["doc_id"]: doc["text"] for doc in docs}
    encoded = {doc_id: pieces.encode(text) for doc_id, text in texts.items()}
    assert set(jobs.round_trip_pieces(spark, small_dir).collect()) == {
        (doc_id, len(ids), sha256(",".join(map(str, ids))), sha256(pieces.decode(ids)))
        for doc_id, ids in encoded.items()
    }
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(jobs.BPE_VOCABULARY_FILE))
    )
    counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in texts.items()
    }
    assert set(jobs.count_tokens(spark, small_dir).collect()) == {
        (doc_id, len(texts[doc_id].encode()), count, count > 2_048)
        for doc_id, count in counts.items()
    }
