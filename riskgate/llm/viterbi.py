"""Streaming Viterbi segmentation of text into the pieces of a SentencePiece vocabulary.

The window holds only boundaries from which a piece can still be completed, so its size is bounded
by the longest piece. Once the best paths to all of them share a boundary, no later text can change
the pieces before it, so those pieces are emitted and released from memory.

In a unigram model, the step score is the piece's log probability. In a byte-pair encoding (BPE)
model, the scores are merge ranks, which are not additive. A sequence is a valid BPE encoding if and
only if every adjacent pair of pieces is unchanged when re-encoded on its own (Berglund and van der
Merwe, 2023). Steps between such pairs score zero and all others are unreachable, so the best path
matches the model's own encoding.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cache, lru_cache

UNREACHABLE_SCORE = -math.inf
# A unigram model scores an out-of-vocabulary character this far below its rarest piece.
UNKNOWN_PENALTY = 10.0

StepScore = Callable[[str, str], float]


@dataclass(slots=True)
class Boundary:
    """A position between characters, with the score and last piece of the best path to it."""

    position: int
    score: float
    piece: str
    previous: "Boundary | None"


# The latest boundary, plus a (prefix, start boundary) pair for each piece that may be in progress.
Window = tuple[Boundary, list[tuple[str, Boundary]]]


class Segmenter:
    """Segments text into pieces. A character that no piece covers is emitted on its own."""

    def __init__(self, pieces: Iterable[str], step_score: StepScore):
        self._pieces = frozenset(pieces)
        self._prefixes = {
            piece[:end] for piece in self._pieces for end in range(1, len(piece) + 1)
        }
        self._step_score = step_score
        self.max_piece_length = max(map(len, self._pieces), default=1)

    def stream(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield each piece as soon as no later character can change it."""
        window = _initial_window()
        for character in characters:
            latest, candidates = window = self._advance(window, character)
            yield from _commit(
                _common_ancestor([latest, *(start for _, start in candidates)])
            )
        yield from _commit(window[0])

    def each(self, texts: Iterable[str]) -> Iterator[list[str]]:
        """Segment each short text, reusing state for the prefix shared with the previous text."""
        windows, previous_text = [_initial_window()], ""
        for text in texts:
            prefix_length = len(previous_text)
            while not text.startswith(previous_text[:prefix_length]):
                prefix_length -= 1
            del windows[prefix_length + 1 :]
            for character in text[prefix_length:]:
                windows.append(self._advance(windows[-1], character))
            previous_text = text
            yield _backtrack(windows[-1][0])

    def _advance(self, window: Window, character: str) -> Window:
        (last, active), prefixes = window, self._prefixes
        candidates = [
            (prefix, start)
            for text, start in active
            if (prefix := text + character) in prefixes
        ]
        candidates.append((character, last))
        best_score = UNREACHABLE_SCORE
        for text, start in candidates:
            if start is last or text in self._pieces:
                score = start.score + self._step_score(start.piece, text)
                if score > best_score:
                    best_score = score
                    latest = Boundary(last.position + 1, score, text, start)
                    if score == 0:
                        break
        return latest, candidates


def unigram_steps(scores: dict[str, float]) -> StepScore:
    """Build the step scorer for a unigram model, whose scores are log probabilities."""
    unknown_score = min(scores.values(), default=0.0) - UNKNOWN_PENALTY
    return lambda _, piece: scores.get(piece, unknown_score)


def byte_pair_steps(scores: dict[str, float]) -> StepScore:
    """Build the step scorer for BPE, which merges the top-scoring pair first (leftmost on ties)."""

    @cache
    def trace_merges(piece: str) -> list[tuple[str, str, float]]:
        """Return (first symbol, last symbol, next merge score) for each merge stage of a piece."""
        symbols, stages = list(piece), []
        while True:
            merge_scores = [
                scores.get(left + right, UNREACHABLE_SCORE)
                for left, right in zip(symbols, symbols[1:])
            ]
            best_score = max(merge_scores, default=UNREACHABLE_SCORE)
            stages.append((symbols[0], symbols[-1], best_score))
            if best_score == UNREACHABLE_SCORE:
                return stages
            index = merge_scores.index(best_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]

    @lru_cache(maxsize=2**15)
    def score_step(previous: str, piece: str) -> float:
        """Replay both pieces' merges in order; reject the step if a cross-boundary merge occurs."""
        if trace_merges(piece)[-1][0] != piece:
            return UNREACHABLE_SCORE
        if not previous:
            return 0.0
        left_stages = iter(trace_merges(previous))
        right_stages = iter(trace_merges(piece))
        (_, left_end, left_score), (right_start, _, right_score) = next(
            left_stages
        ), next(right_stages)
        while True:
            cross_score = scores.get(left_end + right_start, UNREACHABLE_SCORE)
            if cross_score > left_score and cross_score >= right_score:
                return UNREACHABLE_SCORE
            if left_score == right_score == UNREACHABLE_SCORE:
                return 0.0
            if left_score >= right_score:
                _, left_end, left_score = next(left_stages)
            else:
                right_start, _, right_score = next(right_stages)

    return score_step


def _initial_window() -> Window:
    return Boundary(0, 0.0, "", None), []


def _common_ancestor(boundaries: list[Boundary]) -> Boundary:
    """Return the last boundary shared by the best paths to all the given boundaries."""
    heads = {boundary.position: boundary for boundary in boundaries}
    while len(heads) > 1:
        parent = heads.pop(max(heads)).previous
        heads[parent.position] = parent
    return heads.popitem()[1]


def _backtrack(boundary: Boundary) -> list[str]:
    """Return the pieces on the best path from the last commit to ``boundary``."""
    pieces = []
    while boundary.previous:
        pieces.append(boundary.piece)
        boundary = boundary.previous
    return pieces[::-1]


def _commit(boundary: Boundary) -> list[str]:
    """Return the uncommitted pieces up to ``boundary`` and make it the root of all later paths."""
    pieces, boundary.previous = _backtrack(boundary), None
    return pieces
