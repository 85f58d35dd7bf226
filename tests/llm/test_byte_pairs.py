"""Byte-pair encoding against an established encoder, and its round trip."""

from __future__ import annotations

import random

import pytest
import tiktoken

from llm import byte_pairs, queries


@pytest.fixture(scope="module")
def ranks():
    return queries.tokenizer_file("byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def established(ranks):
    return tiktoken.Encoding(
        "test", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=byte_pairs.read_ranks(ranks), special_tokens={}
    )


@pytest.mark.parametrize("letters", ["a", "ab", "theing ", "aàé", "漢字かな", " \n\t", "-=", "0123", "aB'st \x1c!"])
def test_any_text_has_the_ids_of_the_established_encoder(ranks, established, letters):
    pairs, rng = byte_pairs.BytePairs(byte_pairs.read_ranks(ranks), byte_pairs.SPLIT_PATTERN), random.Random(letters)
    for size in (0, 1, 2, 31, 32, 33, 64, 65, 200, 1000, 4099):
        for _ in range(5):
            text = "".join(rng.choices(letters, k=size))
            ids = pairs.encode(text).tolist()
            assert ids == established.encode_ordinary(text)
            assert pairs.decode(ids) == text.encode()


def test_joining_any_two_encodings_gives_that_of_the_whole(ranks, established):
    pairs, rng = byte_pairs.BytePairs(byte_pairs.read_ranks(ranks), byte_pairs.SPLIT_PATTERN), random.Random(3)
    for _ in range(300):
        word = "".join(rng.choices("etaonis", k=rng.randint(2, 90)))
        cut = rng.randint(0, len(word))
        left, right = (pairs.tokens(part.encode()) if part else [] for part in (word[:cut], word[cut:]))
        assert pairs.joined(left, right) == established.encode_ordinary(word)


def test_tables_with_odd_rows_and_clashing_columns(spark, ranks, established):
    texts = [None, "", " ", "x" * 50_000, "<|endoftext|> is ordinary here", "é 漢字 🙂", "twice", "twice"]
    df = spark.createDataFrame([(t, "own", "own") for t in texts], "text string, ids string, decoded string")
    found = byte_pairs.with_decoded(byte_pairs.with_token_ids(df, ranks), ranks)
    assert found.columns == ["text", "ids", "decoded"]
    for row in found.collect():
        assert row.ids == established.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    assert byte_pairs.with_decoded(byte_pairs.with_token_ids(df.limit(0), ranks), ranks).count() == 0
    nothing = spark.createDataFrame([(None,)], "ids array<int>")
    assert bytes(byte_pairs.with_decoded(nothing, ranks).first().decoded) == b""


def test_query_digests(spark, tmp_path, established):
    import hashlib

    rows = [(1, "One text, two  spaces"), (2, None), (3, "")]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.document_token_ids(spark, str(tmp_path)).collect()}
    for key, text in rows:
        ids = established.encode_ordinary(text or "")
        assert found[key].n_tokens == len(ids)
        assert found[key].ids_sha256 == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert found[key].decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()
