import base64

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import WordPiece

from tests.llm.samples import EDGE_CASE_TEXTS, documents
from txwatch.llm.token_counts import PieceCounter, count_tokens

PIECES = st.sets(st.text("abé", min_size=1, max_size=4), min_size=3, max_size=14)


@settings(max_examples=400)
@given(PIECES, PIECES, st.lists(st.text("abé", min_size=1, max_size=10), min_size=5))
def test_piece_counter_matches_wordpiece_tokenizer(
    initial_pieces, continuation_pieces, words
):
    vocab = [*initial_pieces, *(f"##{piece}" for piece in continuation_pieces)]
    counter = PieceCounter.from_word_pieces(vocab)
    model = WordPiece(
        {piece: token_id for token_id, piece in enumerate(["[UNK]", *vocab])},
        unk_token="[UNK]",
    )
    for word in words:
        assert counter.count(word.encode()) == sum(
            token.id > 0 for token in model.tokenize(word)
        )


def test_out_of_vocabulary_word_counts_as_one_token(spark):
    counter = PieceCounter.from_word_pieces(
        ["a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    )
    counts = count_tokens(
        documents(spark, ["abcdz\tabcdx abcd", None]), counter
    ).orderBy("doc_id")
    assert [tuple(row) for row in counts.collect()] == [
        (0, 4 + 1 + 1, 3, 1),
        (1, 0, 0, 0),
    ]


def test_counts_match_greedy_longest_prefix_tokenization(spark, tokenizer_dir):
    content = (tokenizer_dir / "byte_bpe_50k.tiktoken").read_bytes()
    vocab = {base64.b64decode(line.split()[0]) for line in content.splitlines()}

    def count_greedy_tokens(text):
        total = 0
        for word in (text or "").split():
            remaining = f" {word}".encode()
            while remaining:
                remaining, total = (
                    remaining[
                        max(n for n in range(1, 129) if remaining[:n] in vocab) :
                    ],
                    total + 1,
                )
        return total

    # Python's str.split() also splits on the unit separator, which is not Unicode whitespace.
    texts = [text and text.replace("\x1f", "") for text in EDGE_CASE_TEXTS]
    texts.append("Unbelievably tokenizable antidisestablishment")
    counts = count_tokens(
        documents(spark, texts), PieceCounter.from_ranks(content)
    ).orderBy("doc_id")
    assert [row.n_tokens for row in counts.collect()] == list(
        map(count_greedy_tokens, texts)
    )
