import random
from hashlib import sha256

import pyarrow as pa
import pytest
import tiktoken

from riskloom.llm import queries
from riskloom.llm.bpe import SPLIT_PATTERN, Vocabulary, decode, encode, round_trip
from riskloom.llm.bpe_merging import BpeMerger
from tests.llm.support import generate_random_text, as_multiset, make_dataframe

BYTE_VOCABULARY = {bytes([value]): value for value in range(256)}


def make_tiktoken_encoder(vocabulary):
    ranks = dict(
        zip(
            vocabulary.tokens["spelling"].to_pylist(),
            vocabulary.tokens["token"].to_pylist(),
        )
    )
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def test_query_matches_tiktoken(spark, tiny_dir, vocabulary):
    expected = []
    encoder = make_tiktoken_encoder(vocabulary)
    for doc in queries.read_table(spark, tiny_dir, "documents").collect():
        token_ids = encoder(doc.text)
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc.text)
        )
        expected.append((doc.doc_id, len(token_ids), *digests))
    assert as_multiset(
        queries.token_round_trip(spark, tiny_dir).collect()
    ) == as_multiset(expected)


def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    rng = random.Random(0)
    encoder = make_tiktoken_encoder(vocabulary)
    fragments = [
        *" \n\t\r\x1c\x85\xa0 　aZ9½.'é€語😀\0",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        "a" * 100_001,
        "=" * 5000 + " " * 777 + "x",
        "ab" * 4000,
        "".join(rng.choices("etaoin", k=3000)),
    ]
    texts += [None, "", generate_random_text(1, 400_000)]
    for row in round_trip(
        make_dataframe(spark, enumerate(texts), partitions=1), vocabulary
    ).collect():
        assert row.token_ids == encoder(row.text or ""), row.text
        assert row.decoded == (row.text or "").encode()


def test_pretokenization_matches_tiktoken_across_unicode_versions(spark):
    # Synthetic ranks merge "a" and "1" with any byte, so every incorrect split boundary changes the tokens.
    pairs = [prefix + bytes([value]) for prefix in (b"a", b"1") for value in range(256)]
    synthetic_vocab = Vocabulary.from_ranks(
        BYTE_VOCABULARY | {pair: rank for rank, pair in enumerate(pairs, 256)}
    )
    code_points = [
        *range(0x3000),
        *range(0x3000, 0xD800, 13),
        *range(0xE000, 0x40000, 13),
    ]
    texts = [
        " ".join(f"a{chr(code)} 1{chr(code)}" for code in code_points[start::50])
        for start in range(50)
    ]
    encoder = make_tiktoken_encoder(synthetic_vocab)
    rows = encode(
        make_dataframe(spark, enumerate(texts), partitions=1), synthetic_vocab
    ).collect()
    assert [row.doc_id for row in rows if row.token_ids != encoder(row.text)] == []


@pytest.mark.parametrize("seed", range(6))
def test_merges_match_tiktoken_for_arbitrary_ranks(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"abc", k=rng.randint(2, 5))) for _ in range(60)
    )
    ordered = sorted(tokens, key=len) if seed % 2 else tokens
    synthetic_vocab = Vocabulary.from_ranks(
        BYTE_VOCABULARY | {token: rank for rank, token in enumerate(ordered, 256)}
    )
    assert synthetic_vocab.ranks_ascend == bool(seed % 2)
    words = [
        bytes(rng.choices(b"aaabc", k=size)) for size in [*range(1, 60), 300, 400, 500]
    ] + list(tokens)
    encoder = make_tiktoken_encoder(synthetic_vocab)
    assert BpeMerger(*synthetic_vocab).encode_words(pa.array(words)).to_pylist() == [
        encoder(word.decode()) for word in words
    ]


def test_handles_duplicate_rows_invalid_utf8_and_column_collisions(spark):
    rows = [(None, b"hi", "old"), (None, b"hi", "old"), (1, b"\xff", "old")]
    docs = make_dataframe(spark, rows, "doc_id long, text binary, token_ids string")
    encoded = encode(
        docs.withColumn("text", docs.text.cast("string")),
        Vocabulary.from_ranks(BYTE_VOCABULARY),
    )
    assert encoded.columns == docs.columns
    assert as_multiset(row[0] for row in encoded.select("token_ids").collect()) == {
        (104, 105): 2,
        (239, 191, 189): 1,
    }


def test_decode_skips_invalid_token_ids(spark):
    rows = [(1, [104, None, 999, -1, 105]), (2, None), (3, []), (4, [195]), (5, [999])]
    decoded = decode(
        make_dataframe(spark, rows, "doc_id long, token_ids array<int>"),
        Vocabulary.from_ranks(BYTE_VOCABULARY),
    )
    assert dict(decoded.select("doc_id", "decoded").collect()) == {
        1: b"hi",
        2: b"",
        3: b"",
        4: b"\xc3",
        5: b"",
    }


def test_empty_table(spark):
    assert (
        round_trip(
            make_dataframe(spark, []), Vocabulary.from_ranks(BYTE_VOCABULARY)
        ).collect()
        == []
    )


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError):
        Vocabulary.from_ranks({b"a": 0})
