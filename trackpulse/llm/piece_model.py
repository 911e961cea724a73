"""Tokenize text with a SentencePiece vocabulary in a single left-to-right Viterbi pass.

An Aho-Corasick automaton over the pieces reports, through its output links, every piece that ends at a position.
Each match updates the best score at that position, and the best path is recovered by backtracking from the end.

A unigram model scores a path by the sum of its pieces' log probabilities. BPE scores are merge ranks, which are
not additive. However, a path is a valid BPE segmentation if and only if every adjacent pair of pieces, encoded in
isolation, yields the same two pieces. For BPE, a step therefore scores 0 if it passes that check and is disallowed
otherwise, so the same pass produces the token ids that the model was trained with.
"""

from __future__ import annotations

import math
import re
from array import array
from collections.abc import Callable, Iterable, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

# SentencePiece's space marker, and its penalty for an unknown character relative to the lowest piece score.
SPACE = "▁"
_UNKNOWN_PENALTY = 10.0
_DISALLOWED_SCORE = -math.inf

_PieceType = ModelProto.SentencePiece
_Step = tuple[int, float, int, int]
_WORD = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
_MAX_CACHE_ENTRIES = 680_000
_MAX_CACHE_KEY_LENGTH = 48
_MAX_CACHED_TRANSITIONS = 40


class _BoundedCache(dict):
    """A memoization cache for integer and short string keys that is cleared when full."""

    def __init__(self, function: Callable) -> None:
        self._function = function

    def __missing__(self, key: str | int) -> object:
        value = self._function(key)
        if isinstance(key, int) or len(key) <= _MAX_CACHE_KEY_LENGTH:
            if len(self) >= _MAX_CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


class _State(dict):
    """An automaton state: its transitions by character, its ``failure`` link and the matches that end in it."""

    __slots__ = ("failure", "outputs")

    def __missing__(self, char: str) -> _State:
        target = self if self.failure is None else self.failure[char]
        if len(self) < _MAX_CACHED_TRANSITIONS:
            self[char] = target
        return target


def _build_automaton(steps: Mapping[str, _Step], unknown_step: _Step) -> _State:
    """Build the Aho-Corasick automaton and return its root. Outputs follow the output links, longest first.

    A character that is not itself a piece falls back to ``unknown_step``, so every position is reachable.
    """
    states = {"": _State()}
    states[""].failure, states[""].outputs = None, (unknown_step,)
    for prefix in sorted(
        {piece[:end] for piece in steps for end in range(1, len(piece) + 1)}, key=len
    ):
        state = states[prefix] = states[prefix[:-1]][prefix[-1]] = _State()
        state.failure = next(
            states[prefix[start:]]
            for start in range(1, len(prefix) + 1)
            if prefix[start:] in states
        )
        exact_match = (steps[prefix],) if prefix in steps else ()
        state.outputs = (
            exact_match
            if exact_match and len(prefix) == 1
            else exact_match + state.failure.outputs
        )
    return states[""]


class PieceModel:
    """An encoder and decoder built from the contents of a SentencePiece ``.model`` file."""

    def __init__(self, serialized: bytes) -> None:
        self._serialized = serialized
        model = ModelProto.FromString(serialized)
        if model.trainer_spec.model_type not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE):
            raise ValueError("only unigram and BPE models are supported")
        if model.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(
                "models that attach spaces to the end of a word are not supported"
            )
        if any(
            entry.type in (_PieceType.USER_DEFINED, _PieceType.UNUSED)
            for entry in model.pieces
        ):
            raise ValueError(
                "models with user-defined or unused pieces are not supported"
            )
        processor = SentencePieceProcessor(model_proto=serialized)
        self._normalize = processor.normalize
        self._unknown_id = processor.unk_id()
        self._is_bpe = model.trainer_spec.model_type == TrainerSpec.BPE
        self._has_bytes = model.trainer_spec.byte_fallback
        self._adds_space = model.normalizer_spec.add_dummy_prefix
        self._ids = {
            entry.piece: piece_id for piece_id, entry in enumerate(model.pieces)
        }
        self._scores = {
            entry.piece: entry.score
            for entry in model.pieces
            if entry.type == _PieceType.NORMAL
        }
        self._surfaces = pa.array(
            [
                _piece_bytes(entry, model.trainer_spec.unk_surface)
                for entry in model.pieces
            ]
        )
        self._is_control = [entry.type == _PieceType.CONTROL for entry in model.pieces]
        self._opens_word = [entry.piece.startswith(SPACE) for entry in model.pieces]

        # Paths store piece ids. Unknown characters use the unknown id; the start sentinel is one past the last id.
        self._pieces = [*(entry.piece for entry in model.pieces), ""]
        self._start = len(model.pieces)
        self._packed = [_pack([piece_id]) for piece_id in range(self._start)]
        steps = {
            piece: self._step(self._ids[piece], len(piece), score)
            for piece, score in self._scores.items()
        }
        self._root = _build_automaton(
            steps,
            self._step(
                self._unknown_id, 1, min(self._scores.values()) - _UNKNOWN_PENALTY
            ),
        )
        # If no piece crosses a word boundary, words can be tokenized independently and cached.
        self._splits_at_words = all(_WORD.fullmatch(piece) for piece in self._scores)
        self._packed_ids = _BoundedCache(self._best_path)
        self._may_follow = _BoundedCache(self._survive_merging)

    def __reduce__(self) -> tuple:
        """Pickle only the serialized model file and rebuild the instance when unpickling."""
        return PieceModel, (self._serialized,)

    def encode(self, text: str) -> np.ndarray:
        normalized = self._normalize(text)
        chunks = _WORD.findall(normalized) if self._splits_at_words else [normalized]
        return np.frombuffer(
            b"".join(map(self._packed_ids.__getitem__, chunks)), np.int32
        )

    def decode(self, ids: np.ndarray) -> str:
        """Decode ``ids`` to text. Out-of-vocabulary ids become the unknown piece, and invalid UTF-8 becomes U+FFFD."""
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id)
        first_id = next(
            (piece_id for piece_id in ids if not self._is_control[piece_id]), None
        )
        if first_id is None:
            return ""
        surfaces = self._surfaces.take(ids)
        text = (
            surfaces.buffers()[2][: surfaces.total_values_length]
            .to_pybytes()
            .decode(errors="replace")
        )
        return text[1:] if self._adds_space and self._opens_word[first_id] else text

    def _step(self, piece_id: int, length: int, score: float) -> _Step:
        """Build a piece's automaton output. Adding the previous piece's id to the last element gives the pair key."""
        return length, score, piece_id, piece_id * len(self._pieces)

    def _best_path(self, chunk: str) -> bytes:
        """Return the packed ids of the Viterbi path, tracking the best score and last piece id for each prefix."""
        best_scores = [0.0]
        last_ids = [self._start]
        state = self._root
        is_bpe = self._is_bpe
        is_valid_pair = self._may_follow
        for char in chunk:
            state, max_score = state[char], _DISALLOWED_SCORE
            for length, score, piece_id, pair_offset in state.outputs:
                if is_bpe:
                    # Exactly one candidate forms a valid BPE pair.
                    if is_valid_pair[pair_offset + last_ids[-length]]:
                        max_score = best_scores[-length]
                        best_id = piece_id
                        break
                elif (path_score := best_scores[-length] + score) > max_score:
                    max_score, best_id = path_score, piece_id
            best_scores.append(max_score)
            last_ids.append(best_id)

        path, end = [], len(chunk)
        while end:
            if (piece_id := last_ids[end]) != self._unknown_id:
                path.append(self._packed[piece_id])
                end -= len(self._pieces[piece_id])
                continue
            end -= 1
            if self._has_bytes:
                path.append(
                    _pack(self._ids[f"<0x{byte:02X}>"] for byte in chunk[end].encode())
                )
            elif last_ids[end] != piece_id:
                path.append(self._packed[piece_id])
        return b"".join(path[::-1])

    def _survive_merging(self, pair_key: int) -> bool:
        """Check whether BPE re-encodes two adjacent pieces as the same two pieces. Unknown pieces never merge."""
        piece_ids = reversed(divmod(pair_key, len(self._pieces)))
        pieces = [
            self._pieces[piece_id]
            for piece_id in piece_ids
            if piece_id not in (self._start, self._unknown_id)
        ]
        symbols = list("".join(pieces))
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(a + b, _DISALLOWED_SCORE) for a, b in pairwise(symbols)
            ]
            if (max_score := max(merge_scores)) == _DISALLOWED_SCORE:
                break
            index = merge_scores.index(max_score)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return symbols == pieces


def _pack(ids: Iterable[int]) -> bytes:
    return array("i", ids).tobytes()


def _piece_bytes(entry: ModelProto.SentencePiece, unk_surface: str) -> bytes:
    """Return the bytes that a piece decodes to."""
    if entry.type == _PieceType.BYTE:
        return bytes.fromhex(entry.piece[3:5])
    return (
        {_PieceType.CONTROL: "", _PieceType.UNKNOWN: unk_surface}
        .get(entry.type, entry.piece.replace(SPACE, " "))
        .encode()
    )
