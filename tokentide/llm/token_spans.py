"""Token byte spans for a byte-level BPE tokenizer and a SentencePiece model.

Both libraries report character offsets, which give coarse boundaries. Byte-level and byte-fallback tokens
can start mid-character, so their offsets are derived from the decoded byte lengths of the preceding tokens.
Texts are first split into words at boundaries common to both tokenizers, so frequent words are tokenized once.
"""

import json
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched, chain, count
from operator import itemgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

SPACE_MARK = "▁"

# Bytes that a byte-level vocabulary maps to themselves. The rest map to code points starting at 256.
PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# UTF-8 lead bytes that cannot start a whitespace character or the space marker.
NON_WHITESPACE_LEAD_BYTES = bytes(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

# Prepended before tokenizing so that no word is treated as the start of a text.
DUMMY_PREFIX = b" x"
WORD_BATCH_SIZE = 256

MEMO_WORDS = 2**20
MAX_CACHED_WORD_BYTES = 32

# Sentinel id that replaces a word's tokens when they do not decode back to that word.
DECODE_MISMATCH = -1


class TokenSpans(NamedTuple):
    """Token ids for consecutive texts, with each token's end offset in the concatenated bytes."""

    ids: np.ndarray
    ends: np.ndarray


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def flatten_binary_array(values: pa.LargeBinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' concatenated bytes, along with their offsets."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def build_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """Build an Arrow binary array from bytes and offsets; the inverse of `flatten_binary_array`."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def _is_char_start(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


class _SpanTokenizer:
    """Wraps a function that maps text to token ids and character start offsets, along with each id's bytes."""

    def __init__(
        self,
        tokenize: Callable[[str], tuple[list[int], list[int]]],
        token_bytes: list[bytes],
    ):
        self._tokenize = tokenize
        self.spellings = pa.array(token_bytes, pa.large_binary())
        self._opens_character = _is_char_start(
            np.array([(token or b" ")[0] for token in token_bytes])
        )

    def spans(
        self, texts: list[str], words: pa.LargeBinaryArray, sign: int
    ) -> tuple[pa.Array, pa.BooleanArray]:
        """Tokenize `texts` and return each word's tokens, packed as (id, `sign` * width), and whether they round-trip."""
        ids, char_starts = zip(*map(self._tokenize, texts), strict=True)
        text_offsets = np.repeat(
            lengths_to_offsets(list(map(len, texts)))[:-1], list(map(len, ids))
        )
        ids, char_starts = (
            np.fromiter(chain.from_iterable(lists), np.int64)
            for lists in (ids, char_starts)
        )
        data, word_starts = flatten_binary_array(words)
        coarse_starts = np.append(np.flatnonzero(_is_char_start(data)), len(data))[
            char_starts + text_offsets
        ]

        decoded, decoded_starts = flatten_binary_array(self.spellings.take(ids))
        anchor_idx = np.maximum.accumulate(
            np.where(self._opens_character[ids], np.arange(len(ids)), 0)
        )
        byte_starts = (
            coarse_starts[anchor_idx] + decoded_starts[:-1] - decoded_starts[anchor_idx]
        )

        first_token_idx = np.searchsorted(byte_starts, word_starts)
        packed = np.column_stack(
            [ids, sign * np.diff(byte_starts, append=len(data))]
        ).astype(np.int32)
        return build_binary_array(packed, first_token_idx * 8), pc.equal(
            build_binary_array(decoded, decoded_starts[first_token_idx]), words
        )


def _load_byte_level_tokenizer(tokenizer_json: str) -> _SpanTokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    non_printable_bytes = [byte for byte in range(256) if byte not in PRINTABLE_BYTES]
    codepoint_to_byte = dict(zip(count(256), non_printable_bytes))
    vocab = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))

    def tokenize(text: str) -> tuple[list[int], list[int]]:
        encoding = tokenizer.encode(text, add_special_tokens=False)
        return encoding.ids, list(map(itemgetter(0), encoding.offsets))

    return _SpanTokenizer(
        tokenize,
        [
            (token or "").translate(codepoint_to_byte).encode("latin-1", "replace")
            for token in vocab
        ],
    )


def _load_sentencepiece_tokenizer(model: bytes) -> _SpanTokenizer:
    processor = SentencePieceProcessor(model_proto=model)

    def decode_piece(piece_id: int) -> bytes:
        piece = processor.id_to_piece(piece_id)
        return (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(piece_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )

    def tokenize(text: str) -> tuple[list[int], list[int]]:
        # SentencePiece adds the leading space itself and excludes it from the offsets.
        encoding = processor.encode(text[1:], return_type="offset_mapping")
        return encoding["ids"], [
            0,
            *[start + 1 for start, _ in encoding["offsets"][1:]],
        ]

    return _SpanTokenizer(
        tokenize, list(map(decode_piece, range(processor.get_piece_size())))
    )


def _build_safe_split_table(pieces: list[bytes]) -> np.ndarray:
    """Build a table, indexed by two adjacent characters' lead bytes, of whether both tokenizers always split there.

    The byte-level regex splits before whitespace that follows non-whitespace, and between a letter and
    punctuation. SentencePiece also splits there unless one of its `pieces` spans such a boundary.
    """
    lead_bytes = b"\0".join(pieces).translate(None, CONTINUATION_BYTES)
    split_table = np.zeros((256, 256), bool)
    for left_bytes, right_bytes in (
        (NON_WHITESPACE_LEAD_BYTES, b" \n"),
        (string.ascii_letters.encode(), string.punctuation.encode()),
    ):
        for right_byte in right_bytes:
            split_table[list(left_bytes), right_byte] = not re.search(
                b"[%s]\\x%02x" % (re.escape(left_bytes), right_byte), lead_bytes
            )
    if not split_table[DUMMY_PREFIX[-1], ord(" ")]:
        raise ValueError("The SentencePiece model has pieces that span several words.")
    return split_table


@dataclass(frozen=True)
class TokenizerPair:
    """Serialized tokenizers: A is a byte-level BPE in `tokenizers` JSON format, and B is a SentencePiece model."""

    byte_level: str
    sentence_piece: bytes

    @classmethod
    def read(cls, byte_level_path: str, sentence_piece_path: str) -> "TokenizerPair":
        config = json.loads(Path(byte_level_path).read_bytes())
        pre_tokenizer = config["pre_tokenizer"] or {}
        if (
            config["normalizer"]
            or pre_tokenizer.get("type") != "ByteLevel"
            or not pre_tokenizer.get("use_regex", True)
        ):
            raise ValueError(f"{byte_level_path} is no plain byte-level tokenizer.")
        # Disable settings that would truncate or pad the output, or trim spaces from the spans.
        config |= {"truncation": None, "padding": None, "post_processor": None}
        return cls(json.dumps(config), Path(sentence_piece_path).read_bytes())

    @cached_property
    def loaded(self) -> "LoadedPair":
        return LoadedPair(
            _load_byte_level_tokenizer(self.byte_level),
            _load_sentencepiece_tokenizer(self.sentence_piece),
        )


class LoadedPair:
    """Both tokenizers loaded in one process, with a bounded token cache for short words."""

    def __init__(self, a: _SpanTokenizer, b: _SpanTokenizer):
        self._a, self._b = a, b
        self._cuts = _build_safe_split_table(b.spellings.to_pylist())
        self._memo: dict[bytes, bytes] = {}
        self.n_ids = max(len(a.spellings), len(b.spellings))

    def tokenize(
        self, texts: pa.LargeBinaryArray
    ) -> tuple[TokenSpans, TokenSpans, np.ndarray]:
        """Return A's and B's token spans and the text offsets. Each text must be empty or start with a space.

        A text that does not round-trip byte for byte through both tokenizers is treated as empty.
        """
        data, offsets = flatten_binary_array(texts)
        words = build_binary_array(
            data, self._word_offsets(data, offsets)
        ).dictionary_encode()
        packed, _ = flatten_binary_array(
            self._look_up(words.dictionary.to_pylist()).take(words.indices)
        )
        ids, widths = packed.view(np.int32).reshape(-1, 2).T
        a_idx = np.flatnonzero(widths > 0)
        b_idx = np.flatnonzero(widths < 0)
        a_spans = TokenSpans(ids[a_idx], np.cumsum(widths[a_idx]))
        b_spans = TokenSpans(ids[b_idx], -np.cumsum(widths[b_idx]))
        if len(mismatch_ends := a_spans.ends[a_spans.ids == DECODE_MISMATCH]):
            has_mismatch = np.isin(
                np.arange(len(texts)), np.searchsorted(offsets, mismatch_ends) - 1
            )
            return self.tokenize(
                pc.if_else(has_mismatch, pa.scalar(b"", texts.type), texts)
            )
        return a_spans, b_spans, offsets

    def _word_offsets(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        is_start = _is_char_start(data)
        lead_bytes = data[is_start].astype(np.uint16)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-1][is_start] = self._cuts.ravel()[
            np.roll(lead_bytes, 1) << 8 | lead_bytes
        ]
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: list[bytes]) -> pa.LargeBinaryArray:
        cached = list(map(self._memo.get, words))
        new_entries = self._tokenize_words(
            [word for word, tokens in zip(words, cached, strict=True) if tokens is None]
        )
        self._memo.update(
            entry
            for entry in new_entries.items()
            if len(entry[0]) <= MAX_CACHED_WORD_BYTES
        )
        # Evict the newest entries first, since frequent words tend to be cached early.
        while len(self._memo) > MEMO_WORDS:
            self._memo.popitem()
        return pa.array(
            [
                tokens or new_entries[word]
                for word, tokens in zip(words, cached, strict=True)
            ],
            pa.large_binary(),
        )

    def _tokenize_words(self, words: list[bytes]) -> dict[bytes, bytes]:
        """Return each word's packed tokens: A's, then B's with negative widths. Words are batched where safe."""
        if not words:
            return {}
        batchable, unbatchable = [], []
        for word in words:
            is_batchable = (
                word.startswith(b" ")
                and word.rstrip(CONTINUATION_BYTES)[-1] in NON_WHITESPACE_LEAD_BYTES
            )
            (batchable if is_batchable else unbatchable).append(word)
        batches = [
            (DUMMY_PREFIX, *batch)
            for batch in chain(
                batched(batchable, WORD_BATCH_SIZE), batched(unbatchable, 1)
            )
        ]
        texts = [b"".join(batch).decode() for batch in batches]
        ordered_words = list(chain.from_iterable(batches))
        word_array = pa.array(ordered_words, pa.large_binary())
        (a, a_round_trips), (b, b_round_trips) = self._a.spans(
            texts, word_array, 1
        ), self._b.spans(texts, word_array, -1)
        tokens = dict(
            zip(
                ordered_words,
                pc.binary_join_element_wise(a, b, pa.scalar(b"", a.type)).to_pylist(),
                strict=True,
            )
        )
        for word in word_array.filter(
            pc.invert(pc.and_(a_round_trips, b_round_trips))
        ).to_pylist():
            tokens[word] = np.array([DECODE_MISMATCH, len(word)], np.int32).tobytes()
        return tokens
