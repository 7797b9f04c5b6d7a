r"""Split texts into pre-tokens for a byte-level BPE tokenizer. Merges never cross pre-token boundaries.

The pre-tokens are the added tokens and, in the text between them, the matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a match starts at a character depends only on its neighbours, so the search for starts is vectorized.
"""

import re
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from shelfmill.llm import ragged, strings

# English contraction suffixes that form a pre-token with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_LETTER, _NUMBER, _SYMBOL, _SPACE = range(4)


def _classify_char(char: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    probes = (("a", _LETTER), ("1", _NUMBER), ("!", _SYMBOL))
    return next(
        (
            char_class
            for probe, char_class in probes
            if len(pre_tokenize(probe + char)) == 1
        ),
        _SPACE,
    )


class PreTokenizer:
    """Vectorized pre-tokenizer. Each occurrence of one of ``added_tokens`` becomes its own pre-token."""

    def __init__(self, added_tokens: Iterable[str]):
        longest_first = sorted(
            (token.encode() for token in added_tokens), key=len, reverse=True
        )
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._ascii_kinds = bytes(
            _classify_char(chr(byte)) for byte in range(128)
        ).ljust(256)
        self._other_kinds = {}

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return all pre-tokens and each text's offset into them. The split is lossless, byte for byte."""
        data, offsets = strings.to_bytes(texts)
        added_spans = [
            match.span()
            for span in pairwise(offsets.tolist())
            for match in self._added.finditer(data, *span)
        ]
        added_spans = np.array(added_spans, np.int64).reshape(-1, 2)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[added_spans] = True

        is_start = _find_match_starts(data, self._kinds(data), is_boundary)
        is_start[
            ragged.concat_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )
        ] = False
        pretoken_offsets = np.flatnonzero(is_start)
        return strings.from_bytes(data, pretoken_offsets), np.searchsorted(
            pretoken_offsets, offsets
        )

    def _kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the character it belongs to."""
        char_classes = np.frombuffer(
            bytearray(data).translate(self._ascii_kinds), np.uint8
        )
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            str(data[non_ascii_indices], "utf-8").encode("utf-32-le"), "<u4"
        )
        distinct_code_points, inverse_indices = strings.distinct(pa.array(code_points))
        chars = list(map(chr, distinct_code_points.to_pylist()))
        self._other_kinds |= {
            char: _classify_char(char)
            for char in chars
            if char not in self._other_kinds
        }
        non_ascii_classes = np.array(
            [self._other_kinds[char] for char in chars], np.uint8
        )[inverse_indices]
        char_classes[non_ascii_indices] = non_ascii_classes[
            np.cumsum(data[non_ascii_indices] >= 0xC0) - 1
        ]
        return char_classes


def _find_match_starts(
    data: np.ndarray, char_classes: np.ndarray, is_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the bytes at which a match starts. Matches and lookaheads never cross a boundary."""
    is_space = char_classes == _SPACE
    is_space_run_end = is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    is_prefix_space = is_space_run_end & (data[:-1] == ord(" "))
    is_start = is_boundary.copy()
    is_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & ~is_prefix_space

    # The last whitespace character before non-whitespace starts a match, at the first of its up to three UTF-8 bytes.
    is_continuation_byte = data[:-1] & 0xC0 == 0x80
    for _ in range(3):
        is_start[:-2] |= is_space_run_end & ~is_continuation_byte
        is_space_run_end = np.roll(is_space_run_end & is_continuation_byte, -1)

    apostrophes = np.flatnonzero((data == ord("'")) & is_start[:-1])
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[data[matches + offset] == ord(letter)]
        is_start[matches + 1] = False
        is_start[matches + 1 + len(suffix)] = True
    return is_start
