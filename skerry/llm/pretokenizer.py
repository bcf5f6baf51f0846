r"""Pre-tokenize UTF-8 text into the words that byte-level BPE encodes independently.

Boundaries are computed from byte classes, vectorised across all texts, and match the standard GPT-2 pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_MAX_CHAR_BYTES = 4

# Code points with the Unicode White_Space property.
_WHITE_SPACE = (
    *range(9, 14),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)


def mark_word_boundaries(data: np.ndarray, split_offsets: np.ndarray) -> np.ndarray:
    """Return a word boundary mask over offsets 0 to ``len(data)``. Words never cross ``split_offsets``."""
    size = len(data)
    data = np.pad(data, (0, _MAX_CHAR_BYTES))
    is_split = np.zeros(len(data), bool)
    is_split[split_offsets] = True
    classes = _classify_bytes(data)
    is_boundary = is_split.copy()
    is_boundary[1:] |= classes[1:] != classes[:-1]

    # The last whitespace character before a word is its own token, except an ASCII space, which prefixes the word.
    before_word = (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_split[1:]
    is_boundary[1:] &= ~(before_word & (data[:-1] == ord(" ")))
    is_boundary[:-1] |= before_word & (data[:-1] < 0x80)
    multibyte_ends = np.flatnonzero(before_word & (data[:-1] >= 0x80))
    is_boundary[
        np.where(
            data[multibyte_ends - 1] >= 0xC0, multibyte_ends - 1, multibyte_ends - 2
        )
    ] = True

    apostrophes = np.flatnonzero(is_boundary & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, byte in enumerate(suffix, 1):
            matches = matches[
                (data[matches + offset] == byte) & ~is_split[matches + offset]
            ]
        is_boundary[matches + 1] = False
        is_boundary[matches + 1 + len(suffix)] = True
    return is_boundary[: size + 1]


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    classes = np.frombuffer(
        bytearray(data).translate(_classify_code_points(np.arange(256)).tobytes()),
        np.uint8,
    )
    multibyte_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[multibyte_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    dict_encoded = pa.array(code_points).dictionary_encode()
    char_classes = _classify_code_points(dict_encoded.dictionary.to_numpy())[
        dict_encoded.indices.to_numpy()
    ]
    classes[multibyte_indices] = np.repeat(
        char_classes, 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    characters = pa.array(list(map(chr, code_points)), pa.string())
    masks = [
        np.array(pc.utf8_is_alpha(characters)),
        np.array(pc.utf8_is_numeric(characters)),
    ]
    return np.select(
        [*masks, np.isin(code_points, _WHITE_SPACE)], [_LETTER, _NUMBER, _SPACE], _OTHER
    ).astype(np.uint8)
