import random

import pyarrow as pa
import pytest

from tests.compare import column
from tests.llm.samples import documents, table, random_words
from txwatch.llm.toxicity import (
    Lexicon,
    drop_toxic,
    fold,
    learn_lexicon,
    score_toxicity,
)

# The toxic terms and their obfuscated variants are synthetic test data.
LEXICON = Lexicon(
    {
        "idiot*": 0.5,
        "idiotic": 0.75,
        "loser": 1.0,
        "trash": 1.0,
        "scum": 1.0,
        "shut up": 2.0,
    }
)


@pytest.mark.parametrize(
    "text, weights",
    [
        ("You IDIOT!!", [0.5]),
        ("idiots, idiotic", [0.5, 0.75]),
        ("1d10t 1o5er id!ot", [0.5, 1.0, 0.5]),
        ("tr@sh $cum @loser trash$$$", [1.0] * 4),
        (
            "l\N{CYRILLIC SMALL LETTER O}ser sc\N{ZERO WIDTH SPACE}um ＴＲＡＳＨ",
            [1.0] * 3,
        ),
        ("Shut\n  up.", [2.0]),
        ("closer losers ioser", []),
        ("Put it in the tr4sh can, you trash", [1.0]),
        ("idiot-proof pond scum", []),
    ],
)
def test_match_handles_obfuscation_word_boundaries_and_allowed_phrases(text, weights):
    assert LEXICON.match(fold(text)) == weights


def test_score_is_length_normalized_and_covers_full_text():
    texts = ["", "loser " + "calm " * 449, "calm " * 1949 + "loser"]
    assert LEXICON.measure(pa.array(texts))[0] == pytest.approx([0, 0.5, 0.2])


def test_learned_lexicon_flags_unseen_toxic_texts_without_false_positives(spark):
    rng, texts = random.Random(9), []
    for i in range(600):
        words = random_words(rng, rng.randint(20, 300))
        for _ in range((1 + len(words) // 50) * (i % 7 == 0)):
            words.insert(
                rng.randrange(len(words)),
                rng.choice(["vrax", "zugg", "grolk" + rng.choice("aeiou")]),
            )
        texts.append(" ".join(words))
    texts[:70:7] = [f"{texts[0]} lighthouse harbour {i}" for i in range(10)]
    docs_df = documents(spark, [*texts, "lighthouse harbour", None, "gr0lkish"])
    labels = [(i, int(i % 7 == 0)) for i in range(400)]
    lexicon = learn_lexicon(
        docs_df,
        table(spark, [*labels, (None, 1), (401, None)], "doc_id long, toxic int"),
    )

    toxic_ids = set(range(0, 603, 7))
    scores = column(score_toxicity(docs_df, lexicon), "score", by="doc_id")
    assert {doc_id for doc_id, score in scores.items() if score >= 0.5} == toxic_ids
    assert {row.doc_id for row in drop_toxic(docs_df, lexicon).collect()} == set(
        range(603)
    ) - toxic_ids
