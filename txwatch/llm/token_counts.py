"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The automaton is LinMaxMatch (Song et al., "Fast WordPiece Tokenization", 2021), modified to store
piece counts instead of lists of pieces.
"""

import base64
from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from txwatch.llm.batches import measure_text
from txwatch.llm.words import Words

_ROOT, _DEAD = 0, -1


class PieceCounter:
    """A byte-level vocabulary trie in which word-initial pieces are prefixed with a space.

    When a node has no transition for the next byte, longest-match-first emits pieces for a prefix of the
    consumed bytes and continues with the suffix. ``_pops`` stores the piece count and ``_fail`` the suffix's node.
    """

    def __init__(self, pieces: Iterable[bytes]):
        children, terminal_nodes = [{}], set()
        for piece in filter(None, pieces):
            node = _ROOT
            for byte in piece:
                node = children[node].setdefault(byte, len(children))
                if node == len(children):
                    children.append({})
            terminal_nodes.add(node)

        self._next = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._fail = [_DEAD] * len(children)
        self._pops = [0] * len(children)
        queue = deque([_ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                self._fail[node], self._pops[node] = (
                    (_ROOT, 1)
                    if node in terminal_nodes
                    else self._recover(parent, byte)
                )
                queue.append(node)

    @classmethod
    def from_word_pieces(
        cls, pieces: Iterable[str], subword_prefix: str = "##"
    ) -> "PieceCounter":
        """Build a counter from a WordPiece vocabulary whose continuation pieces start with ``subword_prefix``."""
        return cls(
            (
                piece[len(subword_prefix) :]
                if piece.startswith(subword_prefix)
                else f" {piece}"
            ).encode()
            for piece in pieces
        )

    @classmethod
    def from_ranks(cls, content: bytes) -> "PieceCounter":
        """Build a counter from a tiktoken rank file's contents. Every byte is a token, so no word is unknown."""
        return cls(map(base64.b64decode, content.split()[::2]))

    def count(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if longest-match-first cannot tokenize it."""
        get_child = self._next.get
        node = _ROOT
        n_pieces = 0
        for byte in b" " + word:
            if child := get_child(node << 8 | byte):
                node = child
                continue
            node, n_popped = self._recover(node, byte)
            if node == _DEAD:
                return 0
            n_pieces += n_popped
        while node > _ROOT:
            node, n_pieces = self._fail[node], n_pieces + self._pops[node]
        return n_pieces if node == _ROOT else 0

    def measure(self, texts: pa.StringArray) -> tuple:
        words = Words.split(texts)
        piece_counts = np.fromiter(map(self.count, words.spellings()), np.int64)
        n_unknown = words.replaced_by(piece_counts == 0).sums()
        return (
            words.replaced_by(piece_counts).sums() + n_unknown,
            words.codes.lengths,
            n_unknown,
        )

    def _recover(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links until ``byte`` has a transition. Return its target and the number of pieces popped."""
        n_popped = 0
        while self._fail[node] != _DEAD:
            node, n_popped = self._fail[node], n_popped + self._pops[node]
            if child := self._next.get(node << 8 | byte):
                return child, n_popped
        return _DEAD, 0


def count_tokens(docs: DataFrame, counter: PieceCounter) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_words`` and ``n_unknown`` for every row, including duplicates.

    All counts are 0 for an empty text. Words are whitespace-delimited and have no length limit. A word
    that cannot be tokenized with the vocabulary counts as one token.
    """
    counts = measure_text(
        docs.sparkSession,
        counter.measure,
        "n_tokens long, n_words long, n_unknown long",
    )
    return docs.select("doc_id", counts.alias("counts")).select("doc_id", "counts.*")
