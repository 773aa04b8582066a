"""Text normalisation to lowercase letters, for models that operate on words."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cartloom.llm import arrays

SPACE = 0x20
# UTF-8 (lead byte, second-byte range, byte length) of non-letters: Latin-1 symbols, punctuation and symbols, emoji.
_UTF8_SYMBOL_RANGES = (
    (0xC2, range(0x80, 0xC0), 2),
    (0xE2, range(0x80, 0xB0), 3),
    (0xF0, range(0x9F, 0xA0), 4),
)


def normalize_texts(
    texts: pa.Array, keep_chars: str = ""
) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase the texts, pad each with a space on both sides, and return their bytes and offsets.

    Digits, punctuation and symbols are replaced with spaces, except for the ASCII characters in ``keep_chars``.
    """
    data, offsets = arrays.unpack_binary(
        pc.binary_join_element_wise("", pc.utf8_lower(texts.cast(pa.string())), "", " ")
    )
    allowed_bytes = {
        *range(ord("a"), ord("z") + 1),
        *range(0x80, 0x100),
        *keep_chars.encode(),
    }
    translation_table = bytes(
        byte if byte in allowed_bytes else SPACE for byte in range(256)
    )
    normalized = np.frombuffer(bytearray(data).translate(translation_table), np.uint8)
    for lead_byte, second_byte_range, length in _UTF8_SYMBOL_RANGES:
        starts = np.flatnonzero(data == lead_byte)
        starts = starts[
            (data[starts + 1] >= second_byte_range.start)
            & (data[starts + 1] < second_byte_range.stop)
        ]
        normalized[starts[:, None] + np.arange(length)] = SPACE
    return normalized, offsets
