"""Split texts into pre-tokens, whose boundaries byte-pair merges never cross."""

import sys

import numpy as np
import tiktoken

# The regex equivalent of `PreTokenizer`: the standard byte-level BPE pattern.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

_OTHER, _LETTER, _NUMBER, _BLANK, _EDGE = range(5)
_BOUNDARY_CODE_POINT = sys.maxunicode + 1


class PreTokenizer:
    """Vectorized implementation of `PATTERN` that splits a batch of texts by character class.

    This is several times faster than regex matching and creates no Python object per pre-token.
    """

    def __init__(self):
        self._classes = np.full(_BOUNDARY_CODE_POINT + 1, _OTHER, np.uint8)
        self._classes[_BOUNDARY_CODE_POINT] = _EDGE
        for class_id, pattern in (
            (_LETTER, r"\p{L}"),
            (_NUMBER, r"\p{N}"),
            (_BLANK, r"\s"),
        ):
            self._classes[_class_code_points(pattern)] = class_id

    def __call__(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return pre-token byte offsets for the UTF-8 texts in `data`, delimited by `offsets`."""
        char_offsets = np.flatnonzero(data & 0xC0 != 0x80)
        code_points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")
        boundaries = np.searchsorted(char_offsets, offsets)
        is_start = self._starts(
            np.insert(code_points, boundaries, _BOUNDARY_CODE_POINT)
        )
        return np.append(
            char_offsets[np.delete(is_start, boundaries + np.arange(len(boundaries)))],
            len(data),
        )

    def _starts(self, code_points: np.ndarray) -> np.ndarray:
        """Return a mask of pre-token starts. Each text must be enclosed by boundary sentinels."""
        classes = self._classes[code_points]
        is_start = np.append(True, classes[1:] != classes[:-1])

        # Split off the last whitespace before non-whitespace; a space joins the next pre-token.
        is_last_whitespace = (classes[:-1] == _BLANK) & (classes[1:] < _BLANK)
        is_start[:-1] |= is_last_whitespace
        is_start[1:] &= ~(is_last_whitespace & (code_points[:-1] == ord(" ")))

        apostrophes = np.flatnonzero(is_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes
            for offset, letter in enumerate(suffix, 1):
                matches = matches[code_points[matches + offset] == ord(letter)]
            is_start[matches + 1] = False
            is_start[matches + 1 + len(suffix)] = True
        return is_start


def _class_code_points(character_class: str) -> np.ndarray:
    """Return the code points in a character class according to tiktoken's Unicode tables.

    Every Unicode release adds letters, so other tables would change some texts' token ids. Encoding
    with a byte-only vocabulary returns exactly the characters that the pattern matches.
    """
    all_chars = (
        np.arange(_BOUNDARY_CODE_POINT, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    ranks = {bytes([byte]): byte for byte in range(256)}
    encoding = tiktoken.Encoding(
        "", pat_str=character_class, mergeable_ranks=ranks, special_tokens={}
    )
    matched = bytes(encoding.encode_ordinary(all_chars)).decode()
    return np.frombuffer(matched.encode("utf-32-le"), "<u4")
