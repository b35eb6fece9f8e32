"""Speculative byte-pair encoding (BPE) that produces the same ids as the ``tokenizers`` library.

A token sequence is the encoding of a word if and only if every token and every adjacent pair encodes to
itself (Berglund and van der Merwe, 2023). The encoder therefore proposes tokens by greedy longest match,
validates all adjacent pairs at once, and falls back to pairwise merging only for words that fail.

Encoding and decoding take one pass and no shuffle, and each distinct word in a batch is encoded once. Ids
are packed into binary as little-endian unsigned 32-bit integers; read them with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

import heapq
import json
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from pagefold.llm.batches import (
    RaggedArray,
    DictionaryEncodedWords,
    list_array,
    map_texts,
    positions_in_runs,
    run_starts,
    sanitize_utf8,
)
from pagefold.llm.pretokenizer import SPECIAL_TOKEN_MARKER, Pretokenizer, token_to_bytes

ID_BYTES = 4
ID_TYPE = "<u4"

# A symbol is a byte value, plus this offset if it ends a word and the vocabulary uses an end-of-word suffix.
_WORD_END = 256
_N_SYMBOLS = 512
_NO_MERGE_RANK = 2**31 - 1
# Merging is vectorised across words, one rank per pass. Longer words would need too many passes, so they use a heap.
_LONG_WORD_THRESHOLD = 256


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules in rank order: the packed id pair ``pairs[rank]`` merges into the token ``results[rank]``.

    Indexed by token id, ``ranks`` holds the token's merge rank (-1 for a single symbol) and ``parts`` its two inputs.
    """

    pairs: pd.Index
    results: np.ndarray
    ranks: np.ndarray
    parts: np.ndarray

    @classmethod
    def of(cls, merges: np.ndarray, n_tokens: int) -> MergeTable:
        """Build the table from rows of (left id, right id, merged id)."""
        left, right, results = merges.T
        ranks = np.full(n_tokens, -1)
        parts = np.zeros((2, n_tokens), np.int64)
        ranks[results], parts[:, results] = np.arange(len(results)), (left, right)
        if (
            len(set(results)) < len(results)
            or (np.maximum(ranks[left], ranks[right]) >= ranks[results]).any()
        ):
            raise ValueError(
                "each token must be made by one merge, after the merges that make its halves"
            )
        return cls(pd.Index(left * n_tokens + right), results, ranks, parts)

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return each pair's merge rank, or ``_NO_MERGE_RANK`` if it has no merge rule."""
        return self.pairs.get_indexer(left * len(self.ranks) + right) & _NO_MERGE_RANK

    def compatible(
        self,
        left: np.ndarray,
        right: np.ndarray,
        rank_limit: np.ndarray | int = _NO_MERGE_RANK,
    ) -> np.ndarray:
        """Return a mask of the token pairs whose boundary is not crossed by any merge below ``rank_limit``.

        Repeatedly undoing the later of the two tokens' merges visits every pair that was adjacent at the boundary.
        """
        is_compatible = np.ones(len(left), bool)
        pair_ids = np.arange(len(left))
        rank_limit = np.broadcast_to(rank_limit, len(left))
        while len(pair_ids):
            can_merge = self.rank_of(left, right) < rank_limit
            is_compatible[pair_ids[can_merge]] = False
            left_rank = self.ranks[left]
            right_rank = self.ranks[right]
            is_active = ~can_merge & (np.maximum(left_rank, right_rank) >= 0)
            undo_left = left_rank > right_rank
            # Equal-rank merges apply left to right, so a boundary merge wins a tie only against the right token.
            pair_ids = pair_ids[is_active]
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)[is_active]
            left = np.where(undo_left, self.parts[1][left], left)[is_active]
            right = np.where(undo_left, right, self.parts[0][right])[is_active]
        return is_compatible

    def encode_to_themselves(self) -> np.ndarray:
        """Return a mask of the tokens that are reproduced by applying BPE to their own symbols."""
        left, right = self.parts[:, self.results]
        is_valid = np.ones(len(self.ranks), bool)
        is_valid[self.results] = self.compatible(left, right, self.ranks[self.results])
        while (
            has_invalid_part := is_valid[self.results]
            & ~(is_valid[left] & is_valid[right])
        ).any():
            is_valid[self.results[has_invalid_part]] = False
        return is_valid

    def merge(self, words: RaggedArray) -> RaggedArray:
        """Return the exact BPE encoding of words given as sequences of single-symbol token ids."""
        is_long = words.lengths > _LONG_WORD_THRESHOLD
        completed = [(np.zeros(0, int), np.zeros(0, int))]
        for word_id in np.flatnonzero(is_long):
            merged = self._merge_long(
                words.values[words.offsets[word_id] : words.offsets[word_id + 1]]
            )
            completed.append((merged, np.full(len(merged), word_id)))
        tokens, word_ids = (
            values[np.repeat(~is_long, words.lengths)]
            for values in (words.values, words.owners)
        )
        ranks = np.empty(len(tokens), np.int64)
        stale = np.arange(len(tokens))
        while len(tokens):
            next_pos = np.minimum(stale + 1, len(tokens) - 1)
            same_word = (next_pos > stale) & (word_ids[next_pos] == word_ids[stale])
            ranks[stale] = np.where(
                same_word, self.rank_of(tokens[stale], tokens[next_pos]), _NO_MERGE_RANK
            )
            starts = run_starts(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(ranks))
            )
            is_active = min_ranks < _NO_MERGE_RANK
            completed.append((tokens[~is_active], word_ids[~is_active]))
            merge_pos = np.flatnonzero((ranks == min_ranks) & is_active)
            merge_pos = merge_pos[
                positions_in_runs(merge_pos - np.arange(len(merge_pos))) % 2 == 0
            ]
            tokens[merge_pos], is_active[merge_pos + 1] = (
                self.results[ranks[merge_pos]],
                False,
            )
            active = np.flatnonzero(is_active)
            tokens = tokens[active]
            word_ids = word_ids[active]
            ranks = ranks[active]
            merge_pos = np.searchsorted(active, merge_pos)
            stale = np.concatenate([merge_pos, np.maximum(merge_pos - 1, 0)])
        return RaggedArray.of_owners(*map(np.concatenate, zip(*completed)), len(words))

    def _merge_long(self, symbols: np.ndarray) -> np.ndarray:
        tokens = [*symbols.tolist(), -1]
        ranks = [*self.rank_of(symbols[:-1], symbols[1:]).tolist(), _NO_MERGE_RANK]
        prev_pos = list(range(-1, len(symbols)))
        next_pos = list(range(1, len(symbols) + 1))
        heap = sorted(
            rank << 32 | pos for pos, rank in enumerate(ranks) if rank < _NO_MERGE_RANK
        )
        while heap:
            rank, pos = divmod(heapq.heappop(heap), 2**32)
            if ranks[pos] != rank:
                continue
            right = next_pos[pos]
            tokens[pos], tokens[right], ranks[right] = (
                int(self.results[rank]),
                -1,
                _NO_MERGE_RANK,
            )
            next_pos[pos], prev_pos[next_pos[right]] = next_pos[right], pos
            for left in (prev_pos[pos], pos) if pos else (pos,):
                pair = tokens[left] * len(self.ranks) + tokens[next_pos[left]]
                ranks[left] = (
                    self.pairs.get_loc(pair)
                    if next_pos[left] < len(symbols) and pair in self.pairs
                    else _NO_MERGE_RANK
                )
                if ranks[left] < _NO_MERGE_RANK:
                    heapq.heappush(heap, ranks[left] << 32 | left)
        return np.array([token for token in tokens if token >= 0])


@dataclass(frozen=True)
class Trie:
    """A prefix tree over token symbols. ``edges[n]`` is a packed (node, symbol) pair leading to node ``n + 1``."""

    edges: pd.Index
    token_at: np.ndarray

    @classmethod
    def of(cls, token_symbols: dict[int, list[int]]) -> Trie:
        """Build a trie from a mapping of token id to symbol sequence."""
        edges, terminal_nodes = {}, []
        for symbols in token_symbols.values():
            node = 0
            for symbol in symbols:
                node = edges.setdefault(node * _N_SYMBOLS + symbol, len(edges) + 1)
            terminal_nodes.append(node)
        token_at = np.full(len(edges) + 1, -1, np.int32)
        token_at[terminal_nodes] = list(token_symbols)
        return cls(pd.Index(list(edges)), token_at)

    def step(self, nodes: np.ndarray | int, symbols: np.ndarray) -> np.ndarray:
        """Return the child node for each node and symbol, or 0 if there is no such edge."""
        return self.edges.get_indexer(nodes * _N_SYMBOLS + symbols) + 1

    def longest_matches(self, words: RaggedArray) -> RaggedArray:
        """Tokenize each word left to right by greedy longest match, vectorised across words."""
        results = [(np.zeros(0, int), np.zeros(0, int))]
        word_ids = np.arange(len(words))
        cursors = words.starts.copy()
        while len(word_ids):
            ends = words.offsets[word_ids + 1]
            tokens = np.empty(len(word_ids), np.int64)
            active = np.arange(len(word_ids))
            positions = cursors.copy()
            nodes = 0
            while len(active):
                nodes = self.step(nodes, words.values[positions])
                positions = positions + 1
                matches = np.flatnonzero(self.token_at[nodes] >= 0)
                tokens[active[matches]], cursors[active[matches]] = (
                    self.token_at[nodes[matches]],
                    positions[matches],
                )
                remaining = np.flatnonzero((nodes > 0) & (positions < ends[active]))
                active = active[remaining]
                positions = positions[remaining]
                nodes = nodes[remaining]
            results.append((tokens, word_ids))
            word_ids = word_ids[cursors < ends]
            cursors = cursors[cursors < ends]
        return RaggedArray.of_owners(*map(np.concatenate, zip(*results)), len(words))


@dataclass(frozen=True)
class Tokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix."""

    pretokenizer: Pretokenizer
    merges: MergeTable
    trie: Trie
    word_end: int
    decoded_tokens: pa.Array
    separator: bytes

    @classmethod
    def from_file(cls, path: str | Path) -> Tokenizer:
        """Load a ``tokenizers`` JSON file, ignoring its truncation, padding and post-processor settings.

        Only the driver reads the file; the lookup tables are serialised with the tasks.
        """
        text = Path(path).read_text("utf-8")
        config = json.loads(text)
        hf_tokenizer = tokenizers.Tokenizer.from_str(text)
        model = config["model"]
        decoder = (config["decoder"] or {}).get("type")
        unsupported_options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        if (
            model["type"] != "BPE"
            or any(map(model.get, unsupported_options))
            or decoder not in (None, "ByteLevel")
        ):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        pretokenizer = Pretokenizer.of(
            config, hf_tokenizer.normalizer, hf_tokenizer.pre_tokenizer
        )
        vocabulary = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        base_tokens = {
            token_id: token
            for token, token_id in vocabulary.items()
            if token_id not in added_tokens
        }
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        triples = np.array(
            [
                [vocabulary[token] for token in (left, right, left + right)]
                for left, right in pairs
            ],
            int,
        )
        merges = MergeTable.of(
            triples.reshape(-1, 3), max(base_tokens | added_tokens) + 1
        )

        def to_symbols(token: str) -> list[int]:
            *prefix, last = token_to_bytes(token.removesuffix(suffix))
            return [*prefix, last + _WORD_END * bool(suffix and token.endswith(suffix))]

        is_valid = merges.encode_to_themselves()
        token_symbols = {
            token_id: to_symbols(token)
            for token_id, token in base_tokens.items()
            if is_valid[token_id]
        }
        trie = Trie.of(
            token_symbols
            | {
                token_id: list(SPECIAL_TOKEN_MARKER + content)
                for token_id, content in added_tokens.items()
            }
        )
        if (
            trie.token_at[trie.step(0, np.arange(_N_SYMBOLS if suffix else _WORD_END))]
            < 0
        ).any():
            raise ValueError(f"{path} lacks a token for some single bytes")
        id_to_bytes = {
            token_id: token_to_bytes(token) if decoder else token.encode()
            for token_id, token in base_tokens.items()
        } | added_tokens
        decoded = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(len(is_valid))],
            pa.binary(),
        )
        return cls(
            pretokenizer,
            merges,
            trie,
            _WORD_END * bool(suffix),
            decoded,
            b"" if decoder else b" ",
        )

    def encode_batch(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids for each text in a batch."""
        segments = DictionaryEncodedWords.of(RaggedArray.of_bytes(texts))
        words, segment_ids = self.pretokenizer.words(segments.distinct)
        words = words.dictionary_encode()
        word_tokens = self._encode_words(RaggedArray.of_bytes(words.dictionary))
        ids = RaggedArray(
            word_tokens.values.astype(ID_TYPE), word_tokens.offsets
        ).to_binary()
        for codes in (
            RaggedArray.of_owners(
                words.indices.to_numpy(), segment_ids, len(segments.distinct)
            ),
            segments.codes,
        ):
            gathered = RaggedArray.of_bytes(ids.take(codes.values))
            ids = RaggedArray(
                gathered.values, gathered.offsets[codes.offsets]
            ).to_binary()
        return ids

    def _encode_words(self, words: RaggedArray) -> RaggedArray:
        words = RaggedArray(words.values.astype(np.int64), words.offsets)
        is_special = words.values[words.starts] == SPECIAL_TOKEN_MARKER[0]
        words.values[words.offsets[1:][~is_special] - 1] += self.word_end

        # Skip greedy matching for long words: it takes one pass per symbol and would rarely pass validation.
        needs_fallback = (words.lengths > _LONG_WORD_THRESHOLD) & ~is_special
        candidate_ids = np.flatnonzero(~needs_fallback)
        proposal = self.trie.longest_matches(words.take(candidate_ids))
        tokens = proposal.values
        word_ids = candidate_ids[proposal.owners]
        boundaries = np.flatnonzero(word_ids[1:] == word_ids[:-1])
        pair_codes, pairs = pd.factorize(
            tokens[boundaries] << 32 | tokens[boundaries + 1]
        )
        needs_fallback[
            word_ids[
                boundaries[
                    ~self.merges.compatible(pairs >> 32, pairs & 2**32 - 1)[pair_codes]
                ]
            ]
        ] = True

        fallback_ids = np.flatnonzero(needs_fallback)
        is_accepted = ~needs_fallback[word_ids]
        symbols = words.take(fallback_ids)
        symbol_to_token = self.trie.token_at[
            self.trie.step(0, np.arange(_N_SYMBOLS))
        ].astype(np.int64)
        merged = self.merges.merge(
            RaggedArray(symbol_to_token[symbols.values], symbols.offsets)
        )
        word_ids = np.concatenate([word_ids[is_accepted], fallback_ids[merged.owners]])
        return RaggedArray.of_owners(
            np.concatenate([tokens[is_accepted], merged.values]), word_ids, len(words)
        )


def encode(text: Column | str, tokenizer: Tokenizer) -> Column:
    """Encode the full text as packed token ids (empty for null). Special tokens are recognised but never added."""
    return map_texts(tokenizer.encode_batch, sanitize_utf8(text), "binary")


def decode(ids: Column | str, tokenizer: Tokenizer) -> Column:
    """Decode ids to text (empty for null), keeping special tokens. Without a decoder, tokens are joined by spaces."""
    tokens = tokenizer.decoded_tokens
    separator = tokenizer.separator

    def decode_batch(batch: pa.Array) -> pa.Array:
        packed = RaggedArray.of_bytes(batch)
        token_lists = list_array(
            packed.offsets // ID_BYTES, tokens.take(packed.values.view(ID_TYPE))
        )
        return pc.binary_join(token_lists, separator)

    return make_valid_utf8(
        map_texts(decode_batch, coalesce(ids, lit(b"")), "binary").cast("string")
    )
