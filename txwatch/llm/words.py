"""Dictionary-encoded tokenization, so that each distinct word in a batch of texts is processed only once."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from txwatch.llm.ragged import Ragged


@dataclass(frozen=True)
class Words:
    """A batch of tokenized texts. Each row of ``codes`` encodes one text as indices into ``vocabulary``."""

    vocabulary: pa.StringArray
    codes: Ragged

    @classmethod
    def split(cls, texts: pa.StringArray, ascii_only: bool = False) -> "Words":
        """Tokenize on Unicode whitespace, or on ASCII whitespace if ``ascii_only`` is set."""
        tokens = (
            pc.ascii_split_whitespace if ascii_only else pc.utf8_split_whitespace
        )(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = Ragged.from_lengths(
            np.asarray(encoded.indices), np.asarray(tokens.value_lengths())
        )
        return cls(encoded.dictionary, codes).respelled(encoded.dictionary)

    def respelled(self, vocabulary: pa.StringArray) -> "Words":
        """Return the texts with a replacement vocabulary, dropping words whose new entry is empty."""
        is_nonempty = np.asarray(pc.binary_length(vocabulary)) > 0
        return Words(vocabulary, self.codes.where(is_nonempty[self.codes.values]))

    def spellings(self) -> np.ndarray:
        """Return the vocabulary as UTF-8 ``bytes`` objects."""
        return np.asarray(self.vocabulary.view(pa.binary()))

    def replaced_by(self, values: np.ndarray) -> Ragged:
        """Map each word in the texts to the element of ``values`` at its vocabulary index."""
        return self.codes.with_values(values[self.codes.values])

    def hashes(self) -> Ragged:
        return self.replaced_by(
            np.fromiter(map(xxh3_64_intdigest, self.spellings()), np.uint64).view(
                np.int64
            )
        )


def utf8_bytes(texts: pa.StringArray) -> Ragged:
    """Return a zero-copy view of each text's UTF-8 bytes."""
    if not len(texts):
        return Ragged(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int32, len(texts) + 1, 4 * texts.offset
    ).astype(np.int64)
    return Ragged(
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.StringArray) -> Ragged:
    utf32_bytes = str(utf8_bytes(texts).values, "utf-8").encode("utf-32-le")
    return Ragged.from_lengths(
        np.frombuffer(utf32_bytes, "<u4"), np.asarray(pc.utf8_length(texts))
    )
