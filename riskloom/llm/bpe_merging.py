"""Byte-pair encoding (BPE) and decoding as DuckDB queries. Each task opens its own in-memory database."""

from __future__ import annotations

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import (
    byte_lengths,
    list_lengths,
    build_list_array,
    slice_by_budget,
    iter_text_chunks,
    utf8_bytes,
)

ROWS_PER_QUERY = 1 << 18
LONG_WORD_BYTES = 256

# Each row is one token of a word: its byte range, its rank, and the next token's rank (`follower`, -1 at the end).
# Merging a pair drops the left row, extends the right row's byte range, and updates the preceding row's `follower`.
# A word with no mergeable pairs is emitted one last time with `done` set.
MERGE_LEFTMOST_SQL = """
WITH RECURSIVE state AS (
    SELECT *, false AS done FROM letters
    UNION ALL (
        WITH pairs AS (
            SELECT word, (merged::BIGINT << 32) + start AS priority, stop
            FROM state JOIN merges ON token = head AND follower = tail
            WHERE NOT done
        ), best AS (
            SELECT word, (min(priority) >> 32)::INT AS merged, (min(priority) & 4294967295)::INT AS first,
                   arg_min(stop, priority) AS seam
            FROM pairs GROUP BY word
        )
        SELECT word, if(start = seam, first, start), stop, if(start = seam, merged, token),
               if(stop = first, merged, follower), seam IS NULL
        FROM state LEFT JOIN best USING (word)
        WHERE NOT done AND stop IS DISTINCT FROM seam
    )
)
SELECT word, token FROM state WHERE done ORDER BY start
"""

# Merging one pair per iteration is quadratic in word length. If no merge can create a lower-ranked pair, all pairs of
# the lowest rank can be merged at once. In a run of overlapping pairs, every second one is merged, from left to right.
MERGE_ALL_AT_RANK_SQL = """
WITH RECURSIVE state AS (
    SELECT *, false AS done FROM letters
    UNION ALL (
        WITH pairs AS (
            SELECT word, merged, start AS first, stop AS seam
            FROM state JOIN merges ON token = head AND follower = tail
            WHERE NOT done
        ), lowest AS (
            SELECT word, min(merged) AS merged FROM pairs GROUP BY word
        ), runs AS (
            SELECT *, first - (seam - first) * row_number() OVER (PARTITION BY word ORDER BY first) AS run
            FROM pairs JOIN lowest USING (word, merged)
        ), best AS (
            SELECT first, seam FROM runs QUALIFY row_number() OVER (PARTITION BY word, run ORDER BY first) % 2 = 1
        )
        SELECT word, coalesce(own.first, start), stop, if(own.first IS NULL, token, merged),
               if(follower >= 0 AND stop IN (SELECT first FROM best), merged, follower), merged IS NULL
        FROM state LEFT JOIN lowest USING (word) LEFT JOIN best AS own ON start = own.seam
        WHERE NOT done AND stop NOT IN (SELECT seam FROM best)
    )
)
SELECT word, token FROM state WHERE done ORDER BY start
"""

# Tokens are not always valid UTF-8, so they are concatenated as hex strings.
DECODE_SQL = """
SELECT text, unhex(string_agg(digits, '' ORDER BY place)) AS spelling
FROM positions JOIN vocabulary USING (token)
GROUP BY text
"""


class BpeMerger:
    """BPE encoder and decoder backed by `vocabulary` (token, spelling) and `merges` (head, tail, merged) tables.

    A token's ID is its rank. Set `monotonic_ranks` only if every merge ranks higher than those that produce its inputs.
    """

    def __init__(self, vocabulary: pa.Table, merges: pa.Table, monotonic_ranks: bool):
        # Each task has a single core and no spill directory of its own.
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.database.from_arrow(merges).create("merges")
        self.database.from_arrow(vocabulary).project(
            "token, hex(spelling) AS digits"
        ).create("vocabulary")
        self.tokens, self.spellings = (
            vocabulary[name].combine_chunks() for name in ("token", "spelling")
        )
        self.byte_tokens = self._whole_tokens(
            pa.array([bytes([value]) for value in range(256)])
        ).to_numpy()
        self.long_word_query = (
            MERGE_ALL_AT_RANK_SQL if monotonic_ranks else MERGE_LEFTMOST_SQL
        )

    def close(self) -> None:
        self.database.close()

    def encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode each word as token IDs. Words must be non-empty; those already in the vocabulary skip merging."""
        token_ids = self._whole_tokens(words)
        in_vocab = token_ids.is_valid().to_numpy(zero_copy_only=False)
        is_long = byte_lengths(words) > LONG_WORD_BYTES
        encoded = [
            build_list_array(token_ids.drop_null(), np.ones(in_vocab.sum(), int))
        ]
        indices = [np.flatnonzero(in_vocab)]
        for mask, query in (
            (~in_vocab & ~is_long, MERGE_LEFTMOST_SQL),
            (~in_vocab & is_long, self.long_word_query),
        ):
            encoded += [
                self._contract(chunk, query)
                for chunk in iter_text_chunks([words.filter(mask)], ROWS_PER_QUERY)
            ]
            indices.append(np.flatnonzero(mask))
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(indices), kind="stable")
        )

    def decode(self, sequences: pa.ListArray) -> pa.BinaryArray:
        """Decode each token sequence to bytes, skipping unknown and null tokens."""
        batches = slice_by_budget(list_lengths(sequences), ROWS_PER_QUERY)
        return pa.concat_arrays(
            [
                pa.array([], pa.binary()),
                *(self._spell_out(sequences[batch]) for batch in batches),
            ]
        )

    def _whole_tokens(self, words: pa.BinaryArray) -> pa.Array:
        return self.tokens.take(pc.index_in(words, self.spellings))

    def _contract(self, words: pa.BinaryArray, query: str) -> pa.ListArray:
        data, lengths = utf8_bytes(words)
        start = np.arange(len(data), dtype=np.int32)
        token = self.byte_tokens[data]
        next_token = np.roll(token, -1)
        next_token[np.cumsum(lengths) - 1] = -1
        word_id = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        merged = self._query(
            query,
            "letters",
            word=word_id,
            start=start,
            stop=start + 1,
            token=token,
            follower=next_token,
        )
        return build_list_array(
            merged["token"].combine_chunks(), np.bincount(merged["word"].to_numpy())
        )

    def _spell_out(self, sequences: pa.ListArray) -> pa.BinaryArray:
        row_ids = np.arange(len(sequences), dtype=np.int32)
        token = sequences.flatten()
        token_row_ids = np.repeat(row_ids, list_lengths(sequences))
        position = np.arange(len(token), dtype=np.int32)
        decoded = self._query(
            DECODE_SQL, "positions", text=token_row_ids, place=position, token=token
        )
        return (
            decoded["spelling"]
            .combine_chunks()
            .take(pc.index_in(row_ids, decoded["text"]))
            .fill_null(b"")
        )

    def _query(self, query: str, view_name: str, **columns) -> pa.Table:
        return (
            self.database.register(view_name, pa.table(columns))
            .sql(query)
            .to_arrow_table()
        )
