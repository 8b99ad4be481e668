import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tastemill.llm import bpe, token_counts
from tastemill.llm.inputs import PIECE_BPE_FILE, WORD_BPE_FILE, get_tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, random_words, fuzz_texts
from tests.support import assert_rows

BYTE_BPE = "byte_bpe_50k.json"
TEXTS = EDGE_CASE_TEXTS + fuzz_texts(3000)


@pytest.mark.parametrize("file_name", [WORD_BPE_FILE, BYTE_BPE])
def test_encode_and_decode_match_reference_tokenizer(documents, file_name):
    path = get_tokenizer_path(file_name)
    reference = Tokenizer.from_file(path)
    rows = (
        bpe.round_trip(documents(TEXTS), bpe.BytePairCodec(path))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids for text in TEXTS
    ]
    assert [row.token_ids for row in rows] == expected
    assert [row.decoded for row in rows] == reference.decode_batch(expected, False)


def test_byte_level_bpe_round_trip_is_lossless(documents):
    codec = bpe.BytePairCodec(get_tokenizer_path(BYTE_BPE))
    decoded_df = bpe.decode(bpe.encode(documents(TEXTS), codec), codec)
    assert_rows(
        decoded_df.select("doc_id", "decoded"), enumerate(text or "" for text in TEXTS)
    )


def test_decode_skips_invalid_token_ids(table, codec):
    rows = [(1, None), (2, []), (3, [-1, 320, None, 10**6, 49407])]
    decoded_df = bpe.decode(table("id int, token_ids array<int>", rows), codec).drop(
        "token_ids"
    )
    assert_rows(decoded_df, [(1, ""), (2, ""), (3, "a</w> <|endoftext|>")])


def test_trie_has_one_node_per_distinct_prefix():
    sorted_words = [[1], [1, 2, 3], [1, 2, 4], [1, 5, 4], [6]]
    trie = bpe.Trie.of_sorted(
        np.concatenate(sorted_words), np.array(list(map(len, sorted_words)))
    )
    assert trie.symbols.tolist() == [1, 2, 3, 4, 5, 4, 6]
    assert trie.depths.tolist() == [1, 2, 3, 3, 2, 3, 1]
    assert trie.word_ends.tolist() == [1, 3, 4, 6, 7]


def test_rejects_unsupported_pre_tokenizer_config(tmp_path):
    spec = json.loads(Path(get_tokenizer_path(BYTE_BPE)).read_text(encoding="utf-8"))
    spec["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "whole_texts.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="must split"):
        bpe.BytePairCodec(str(tmp_path / "whole_texts.json"))


def test_token_counts_match_sentencepiece(documents, piece_model):
    reference = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_BPE_FILE))
    counts_df = token_counts.count_tokens(documents(TEXTS), piece_model).drop("text")
    assert_rows(
        counts_df, enumerate(len(reference.encode(text or "")) for text in TEXTS)
    )


def test_long_pre_token_fallback_matches_vectorized_merge(piece_model, monkeypatch):
    texts = pa.array(fuzz_texts(2000))
    vectorized_counts = piece_model.count(texts)
    monkeypatch.setattr(token_counts, "LOCKSTEP_SYMBOLS", 0)
    assert piece_model.count(texts) == vectorized_counts


def test_splitting_pre_tokens_preserves_token_counts(piece_model, monkeypatch):
    texts = pa.array(fuzz_texts(2000))
    unsplit_counts = piece_model.count(texts)
    monkeypatch.setattr(token_counts, "WHOLE_SYMBOLS", 0)
    assert piece_model.count(texts) == unsplit_counts


@pytest.mark.parametrize("separator", ["\t", ",", "世界"])
def test_long_texts_without_spaces_use_vectorized_path(
    piece_model, monkeypatch, separator
):
    monkeypatch.delattr(token_counts.PieceModel, "_survivors_of_long")
    text = separator.join(random_words(random.Random(26), 50_000, "bb"))
    reference = SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_BPE_FILE))
    assert piece_model.count(pa.array([text])).to_pylist() == [
        len(reference.encode(text))
    ]
