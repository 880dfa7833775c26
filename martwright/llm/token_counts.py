"""Token counting for SentencePiece BPE models, with merges vectorized across pre-tokens."""

from __future__ import annotations

import sys
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from martwright.llm.ragged import RaggedArray, lengths_to_bounds, is_run_start
from martwright.llm.tasks import broadcast_cached_factory, apply_text_udf
from martwright.llm.words import code_points, split_and_dictionary_encode

# Each pass applies one merge per row, so cost is quadratic in row length. Longer pre-tokens, such
# as a page of spaces, are merged in overlapping windows of this many characters.
WINDOW = 128

_OUT_OF_VOCAB_CHAR = chr(sys.maxunicode)
_NO_MERGE = np.iinfo(np.int32).max
_CHUNK_BYTES = 4 << 20


def with_token_counts(
    docs: DataFrame, model_file: str | Path, limit: int = 4096
) -> DataFrame:
    """Add `n_bytes` (UTF-8), `n_tokens` and `over_limit` (true when `n_tokens` exceeds `limit`).

    Counts match the sentencepiece library on the full text, excluding BOS and EOS tokens. Null
    text is treated as empty and has zero tokens. Rows are counted independently, regardless of
    ids or duplicates, and no shuffle is needed.
    """
    get_counter = broadcast_cached_factory(
        docs.sparkSession, partial(TokenCounter, Path(model_file).read_bytes())
    )
    n_tokens = apply_text_udf(
        lambda texts: pa.array(get_counter().count(texts)), "bigint", _CHUNK_BYTES
    )
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.withColumns(
        {"n_bytes": n_bytes, "n_tokens": n_tokens, "over_limit": n_tokens > limit}
    )


class TokenCounter:
    """A token counter for BPE models with byte fallback that stores merge rules as arrays.

    Symbols are vocabulary pieces and their characters, numbered from 0. Out-of-vocabulary
    characters never merge and count as one token per byte. Counts do not depend on `window`.
    """

    def __init__(self, model: bytes, window: int = WINDOW) -> None:
        self._stride = window // 2
        self._library = processor = SentencePieceProcessor(model_proto=model)
        reserved_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        scores = {
            processor.id_to_piece(piece_id): processor.get_score(piece_id)
            for piece_id in range(processor.vocab_size())
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        symbols = {
            text: n for n, text in enumerate(sorted({*scores, *"".join(scores)}))
        }
        self._index_symbols(symbols, scores)
        self._index_merges(symbols, scores)

        # No token can span a byte pair that occurs in no piece, so it is safe to split there.
        self._separable = np.ones((256, 256), bool)
        self._separable[:, 0x80:0xC0] = False
        for piece in map(str.encode, scores):
            self._separable[list(piece[:-1]), list(piece[1:])] = False

        validation_text = "".join(list(scores)[::7]) + _OUT_OF_VOCAB_CHAR
        if self.count(pa.array([validation_text]))[0] != len(
            processor.encode(validation_text)
        ):
            raise ValueError("Only BPE models with byte fallback can be counted.")

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text. Pre-tokens are deduplicated before merging."""
        normalized = [self._library.normalize(text) for text in texts.to_pylist()]
        text_bytes = RaggedArray.from_binary(pa.array(normalized, pa.large_string()))
        byte_pairs = (
            np.roll(text_bytes.values, 1).astype(np.uint16) << 8 | text_bytes.values
        )
        pre_tokens, indices_by_text = split_and_dictionary_encode(
            text_bytes, self._separable.ravel()[byte_pairs]
        )

        is_long = pc.utf8_length(pre_tokens).to_numpy() > 2 * self._stride
        merged = self._merge(pre_tokens.filter(~is_long))
        counts = np.empty(len(pre_tokens), np.int64)
        counts[~is_long] = RaggedArray(
            self._tokens_of[merged.values], merged.bounds
        ).sums()
        counts[is_long] = self._count_long(
            pre_tokens.filter(is_long).to_pylist(), self._stride
        )
        return RaggedArray(
            counts[indices_by_text.values], indices_by_text.bounds
        ).sums()

    def _count_long(self, pre_tokens: list[str], stride: int) -> list[int]:
        """Count tokens in long pre-tokens by batch-merging their distinct `2 * stride` windows."""
        windows = list(
            {
                text[start : start + 2 * stride]
                for text in pre_tokens
                for start in _window_starts(text, stride)
            }
        )
        merge_cache = dict(zip(windows, self._merge(pa.array(windows, pa.string()))))
        return [self._splice(text, stride, merge_cache) for text in pre_tokens]

    def _splice(
        self, text: str, stride: int, merge_cache: dict[str, np.ndarray]
    ) -> int:
        """Count a text's tokens by joining consecutive windows at a shared anchor token.

        The count is exact: a merge across two tokens would also occur in any window containing
        both. A misaligned window, as in a run of one character, is retokenized from the anchor.
        If it still differs, later text affects earlier tokens, so retry with wider windows.
        """

        def tokenize_window(start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
            if (window := text[start:end]) not in merge_cache:
                (merge_cache[window],) = self._merge(pa.array([window]))
            return merge_cache[window], start + lengths_to_bounds(
                self._width_of[merge_cache[window]]
            )

        count, (symbols, bounds) = 0, tokenize_window(0, 2 * stride)
        for start in _window_starts(text, stride)[1:]:
            anchor_index = bounds.searchsorted(start + stride // 2, "right") - 1
            count += self._tokens_of[symbols[:anchor_index]].sum()
            anchor_offset = bounds[anchor_index]
            anchor_symbol = symbols[anchor_index]
            for window_start in (start, anchor_offset):
                symbols, bounds = tokenize_window(window_start, start + 2 * stride)
                first_index = bounds.searchsorted(anchor_offset)
                symbols = symbols[first_index:]
                bounds = bounds[first_index:]
                if bounds[0] == anchor_offset and symbols[0] == anchor_symbol:
                    break
            else:
                return self._count_long([text], 2 * stride)[0]
        return count + self._tokens_of[symbols].sum()

    def _merge(self, texts: pa.Array) -> RaggedArray:
        """Return the final symbols. Each pass merges each row's lowest-ranked, leftmost pair."""
        chars = code_points(texts)
        symbols = self._symbol_of[chars.values]
        row_ids = chars.owners()
        rules = self._rules_at(np.arange(len(symbols)), symbols, row_ids)
        finished = [(symbols[:0], row_ids[:0])]
        while len(symbols):
            starts = np.flatnonzero(is_run_start(row_ids))
            best_merges = np.minimum.reduceat(
                self._ranks[rules] << 32 | np.arange(len(rules)), starts
            )
            is_done = best_merges >> 32 == _NO_MERGE
            drop_mask = np.repeat(is_done, np.diff(starts, append=len(row_ids)))
            finished.append((symbols[drop_mask], row_ids[drop_mask]))

            merge_positions = best_merges[~is_done] & 0xFFFFFFFF
            symbols[merge_positions] = self._results[rules[merge_positions]]
            drop_mask[merge_positions + 1] = True
            active_positions = np.flatnonzero(~drop_mask)
            symbols = symbols[active_positions]
            row_ids = row_ids[active_positions]
            rules = rules[active_positions]
            merge_positions = np.searchsorted(active_positions, merge_positions)
            stale_positions = np.concatenate(
                [merge_positions, np.maximum(merge_positions - 1, 0)]
            )
            rules[stale_positions] = self._rules_at(stale_positions, symbols, row_ids)
        symbols, row_ids = map(np.concatenate, zip(*finished))
        lengths = np.bincount(row_ids, minlength=len(chars))
        return RaggedArray(
            symbols[np.argsort(row_ids, kind="stable")], lengths_to_bounds(lengths)
        )

    def _rules_at(
        self, positions: np.ndarray, symbols: np.ndarray, row_ids: np.ndarray
    ) -> np.ndarray:
        """Return the merge rule index for each position's symbol and the next in its row, or -1."""
        next_positions = np.minimum(positions + 1, len(symbols) - 1)
        pairs = symbols[positions].astype(np.int64) << 32 | symbols[next_positions]
        rules = np.searchsorted(self._pairs, pairs)
        has_next = (next_positions > positions) & (
            row_ids[next_positions] == row_ids[positions]
        )
        return np.where(has_next & (self._pairs[rules] == pairs), rules, -1)

    def _index_symbols(self, symbols: dict[str, int], scores: dict[str, float]) -> None:
        continuation_bytes = np.digitize(
            np.arange(sys.maxunicode + 1), [0x80, 0x800, 0x10000]
        )
        self._symbol_of = (len(symbols) + continuation_bytes).astype(np.int32)
        for text, symbol in symbols.items():
            if len(text) == 1:
                self._symbol_of[ord(text)] = symbol
        token_counts = [1 if text in scores else len(text.encode()) for text in symbols]
        self._tokens_of = np.array([*token_counts, 1, 2, 3, 4])
        self._width_of = np.array([*map(len, symbols), 1, 1, 1, 1])

    def _index_merges(self, symbols: dict[str, int], scores: dict[str, float]) -> None:
        rank_by_score = {
            score: n
            for n, score in enumerate(sorted(set(scores.values()), reverse=True))
        }
        rules = sorted(
            (
                symbols[piece[:split]] << 32 | symbols[piece[split:]],
                rank_by_score[score],
                symbols[piece],
            )
            for piece, score in scores.items()
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        )
        sentinel_rule = (np.iinfo(np.int64).max, _NO_MERGE, 0)
        self._pairs, self._ranks, self._results = np.array(
            [*rules, sentinel_rule]
        ).T.copy()


def _window_starts(text: str, stride: int) -> range:
    return range(0, max(len(text) - stride, 1), stride)
