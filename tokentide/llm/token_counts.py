"""Single-pass, shuffle-free token counting for a unigram tokenizer (Kudo, 2018), without materializing tokens.

An Aho-Corasick automaton finds every piece that occurs in a text, ordered by end position.
The Viterbi recurrence then needs only the best score and its token count at each position, so no
lattice, backpointers or token ids are stored.
"""

import heapq
import math
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from ahocorasick import Automaton
from pyspark.sql import Column
from sentencepiece import SentencePieceProcessor

from tokentide.llm.common import WordCache, map_texts

# An out-of-vocabulary character scores this much below the lowest-scoring piece.
UNKNOWN_PENALTY = 10.0

# Match a word with its leading space markers, and detect pieces that cross a word boundary.
WORD_PATTERN = re.compile("▁*+[^▁]+|▁+")
CROSS_WORD_PATTERN = re.compile("[^▁]▁")


@dataclass(frozen=True)
class Unigrams:
    """A unigram tokenizer's piece `scores` and text normalizer.

    With `byte_fallback`, an unknown character is one token per byte; otherwise consecutive unknowns are one token.
    """

    scores: Mapping[str, float]
    normalize: Callable[[str], str] = str
    byte_fallback: bool = False

    @classmethod
    def read(cls, path: str) -> "Unigrams":
        """Load the pieces, scores and normalizer from a local SentencePiece file, regardless of its model type."""
        model = SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        piece_ids = [
            piece_id
            for piece_id in range(len(model))
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in piece_ids
        }
        return cls(
            scores,
            partial(SentencePieceProcessor.Normalize, model),
            any(map(model.is_byte, range(len(model)))),
        )

    def counter(self) -> Callable[[bytes], int]:
        # If no piece or run of unknowns crosses a word boundary, words can be counted independently and cached.
        is_separable = "▁" in self.scores and not any(
            map(CROSS_WORD_PATTERN.search, self.scores)
        )
        split_words = WORD_PATTERN.findall if is_separable else lambda text: [text]
        get_cached_count = WordCache(self._viterbi()).__getitem__
        return lambda text: sum(
            map(
                get_cached_count,
                split_words(self.normalize(text.decode(errors="replace"))),
            )
        )

    def _viterbi(self) -> Callable[[str], int]:
        automaton = Automaton()
        for piece, score in self.scores.items():
            automaton.add_word(piece, (len(piece), score, 1))
        automaton.make_automaton()
        known_chars = {piece for piece in self.scores if len(piece) == 1}
        unknown_score = min(self.scores.values()) - UNKNOWN_PENALTY

        def count_pieces(word: str) -> int:
            matches = automaton.iter(word)
            if not known_chars.issuperset(word):
                unknown_matches = (
                    (
                        end,
                        (
                            1,
                            unknown_score,
                            len(char.encode()) if self.byte_fallback else None,
                        ),
                    )
                    for end, char in enumerate(word)
                    if char not in known_chars
                )
                matches = heapq.merge(
                    matches, unknown_matches, key=lambda match: match[0]
                )
            # Index i covers the prefix ending at character i; the last entry (index -1) is the empty prefix.
            best_scores = [-math.inf] * len(word) + [0.0]
            counts = [0] * (len(word) + 1)
            last_unknown = None
            # Matches with the same end position arrive longest first, so the strict comparison keeps the longest on ties.
            for end, (length, score, num_tokens) in matches:
                if (candidate_score := best_scores[end - length] + score) > best_scores[
                    end
                ]:
                    if num_tokens is None:
                        num_tokens = int(last_unknown != end - 1)
                        last_unknown = end
                    best_scores[end], counts[end] = (
                        candidate_score,
                        counts[end - length] + num_tokens,
                    )
            return counts[len(word) - 1]

        return count_pieces


def count_tokens(text: Column | str, unigrams: Unigrams) -> Column:
    """Count the tokens in the highest-scoring segmentation of each full text; null or empty texts return 0.

    Scores are summed in double precision. Ties go to the longest final piece, then the longest preceding
    piece and so on, matching the original tokenizers. Each row is processed independently.
    """
    if not unigrams.scores:
        raise ValueError("The vocabulary has no pieces.")
    return map_texts(unigrams.counter, text, "bigint")
