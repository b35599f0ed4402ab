"""Token-id files and the BPE tree give back exactly what the tokenizer libraries give."""

import os
import random

import numpy as np
import pytest

from logslice.llm.bpe_tree import TreeCodec, round_trip
from logslice.llm.token_files import Code, WordEncoder, code_lengths, read_ids, tokenize, write_ids
from logslice.session import new_work_dir

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.mark.parametrize("n", [1, 2, 3, 500, 40_000])
def test_codes_are_complete_and_decode_in_lanes(n):
    rng = np.random.default_rng(n)
    counts = rng.zipf(1.4, n)
    lengths = code_lengths(counts)
    assert lengths.max() <= 16 and (n == 1 or (2.0**-lengths).sum() == 1)
    ids = rng.permutation(60_000)[:n]
    written = rng.choice(ids, 5_003, p=counts / counts.sum())
    code = Code(ids, lengths)
    assert (code.decode(*code.encode(written), len(written)) == written).all()


def test_short_codes_go_to_frequent_ids():
    assert code_lengths(np.array([1, 1, 2, 4])).tolist() == [3, 3, 2, 1]


def test_token_files_hold_the_library_ids(spark, docs, texts):
    from tokenizers import Tokenizer

    folder = new_work_dir(spark, "test-tokens")
    write_ids(tokenize(docs, WORDS, 2), folder)
    got = {r["doc_id"]: r for r in read_ids(spark, folder).collect()}
    tokenizer, start = Tokenizer.from_file(WORDS), 0
    for doc, text in sorted(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert (got[doc]["start"], got[doc]["n_tokens"]) == (start, len(ids))
        assert np.frombuffer(got[doc]["ids"], "<u4").tolist() == ids
        start += len(ids)


def test_word_encoding_equals_the_library():
    from tokenizers import Tokenizer

    rng, tokenizer, encoder = random.Random(1), Tokenizer.from_file(WORDS), WordEncoder(WORDS)
    parts = [*"aZeÉéßÿøŒ÷ªº1²½.,!'=\u0338\u0301\x85\t\n\x00\x7f\xad~`@[\u200b日ſİΣσ“—", " ", " ", "'s", "'RE", "tre", "<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(5_000)]
    wanted = [np.array(e.ids, "<u4").tobytes() for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    assert encoder.encode(texts) == wanted
    assert np.frombuffer(encoder.encode(["a <|endoftext|> b"])[0], "<u4").tolist() == [320, 49407, 321]


def test_an_empty_table_gives_empty_files(spark, no_docs):
    folder = new_work_dir(spark, "test-tokens")
    write_ids(tokenize(no_docs, WORDS, 2), folder)
    assert read_ids(spark, folder).count() == 0


@pytest.mark.parametrize("leaf", [2, 7, 40])
def test_tree_encoding_equals_the_library(leaf):
    rng, codec = random.Random(leaf), TreeCodec(RANKS, leaf)
    parts = ["a", "the", "ing", " ", "  ", "\n", "\t", "'s", "'", "12", "é", " ", "\x1c", "😀", "漢", "!!", "ab" * 20, " " * 9, "=-" * 30, "́"]
    for _ in range(1_500):
        text = "".join(rng.choices(parts, k=rng.randint(0, 50)))
        ids = codec.encode(text)
        assert ids == codec.encoding.encode_ordinary(text)
        assert codec.decode(ids) == text.encode()


def test_round_trip_of_whole_documents(docs, no_docs, texts):
    rows = {r["doc_id"]: bytes(r["decoded"]) for r in round_trip(docs, RANKS).collect()}
    assert rows == {i: (t or "").encode() for i, t in texts}
    assert round_trip(no_docs, RANKS).count() == 0
