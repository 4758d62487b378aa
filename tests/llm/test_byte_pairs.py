"""Byte-pair encoding against the tokenizer library that defines the ids. All texts are made up."""

import hashlib
import random
import struct

import tiktoken

from pyspark.sql import functions as F

from searchtrail.llm import byte_pairs

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
ODD_TEXTS = [None, "", " ", "\n\n x", "we'll DON'T", "a" * 70_000, "ab" * 30_000, " " * 1_000_000, "é中\U0001f642 \x1c\x85\xa0",
             "<|endoftext|>", "letters \u0558\U000323b1x and numbers 1\U00012550", "0123456789" * 9]


def library():
    known = byte_pairs.vocabulary()
    return tiktoken.Encoding("plain", pat_str=PATTERN, mergeable_ranks=known.ranks, special_tokens={})


def packed(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def test_same_ids_as_the_library():
    rng, plain = random.Random(5), library()
    letters = ["a", "b", "e", "th", "ing", " ", "\n", "é", "中", "'s", "1", "\t", "\U0001f642", "!", "\u0558"]
    texts = [t or "" for t in ODD_TEXTS if len(t or "") < 100_000] + [
        "".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(2000)]
    known = byte_pairs.Vocabulary(byte_pairs.os.path.join(byte_pairs.os.environ["TOKENIZER_DIR"], byte_pairs.DEFAULT_VOCABULARY))
    got = list(known.encode(texts))
    assert got == [packed(plain.encode_ordinary(t)) for t in texts]
    assert [known.decode(ids).decode() for ids in got] == texts


def test_short_and_long_pieces_merge_alike():
    rng, known = random.Random(6), byte_pairs.vocabulary()
    pieces = {bytes(rng.choices(b"aeinst\xc3\xa9", k=rng.randint(2, 32))) for _ in range(2000)} - known.ranks.keys()
    assert known.merge_short(list(pieces), 32) == [packed(known.merge(p)) for p in pieces]


def test_report_and_columns(spark):
    rows = [(i, t, "kept") for i, t in enumerate(ODD_TEXTS)] + [(0, "again", "kept")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids_sha256 string")
    known = byte_pairs.vocabulary()
    want = {(i, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256((t or "").encode()).hexdigest())
            for (i, t, _), ids in zip(rows, known.encode(t for _, t, _ in rows), strict=True)}
    assert {tuple(r) for r in byte_pairs.round_trip_report(documents).collect()} == want
    texts = byte_pairs.with_token_ids(documents).select("ids_sha256", byte_pairs.decoded(F.col("ids")).cast("string").alias("back"))
    assert {tuple(r) for r in texts.collect()} == {("kept", t or "") for _, t, _ in rows}
    assert byte_pairs.with_token_ids(documents.limit(0)).count() == 0
