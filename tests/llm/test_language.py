import random

import numpy as np
import pyarrow as pa

from tests.llm.samples import documents, table, random_words
from txwatch.llm.language import (
    LanguageFilters,
    identify_language,
    train_language_filters,
)


def test_identifies_synthetic_languages_despite_label_noise(spark):
    rng = random.Random(12)
    alphabets = ["abcdefghijklmnop"] * 9 + ["абвгдежз", "日本語中文字山川"]
    syllables = [
        " ".join("".join(rng.choices(letters, k=2)) for _ in range(15))
        for letters in alphabets
    ]

    def generate_text(language, n_words):
        return " ".join(random_words(rng, n_words, syllables[language % 11]))

    rows = [
        (f"l{(n if n % 29 else n + 1) % 11}", generate_text(n, 60)) for n in range(440)
    ]
    train_df = table(
        spark,
        [*rows, (None, generate_text(0, 50)), ("l1", None)],
        "lang string, text string",
    )
    held_out_texts = [generate_text(n, 12).upper() for n in range(55)] + [
        None,
        "",
        "12 ... 😀",
        "μια γραφή που δεν διδάχτηκε",
    ]
    predictions = (
        identify_language(
            documents(spark, held_out_texts), train_language_filters(train_df)
        )
        .orderBy("doc_id")
        .collect()
    )

    assert [row.lang_pred for row in predictions[:55]] == [
        f"l{n % 11}" for n in range(55)
    ]
    assert all(0.7 < row.score <= 1 for row in predictions[:55])
    assert [tuple(row[1:]) for row in predictions[55:58]] == [("und", 0)] * 3
    assert predictions[58].lang_pred != "und" and predictions[58].score < 0.1


def test_tie_break_prefers_language_with_more_training_text(spark):
    train_df = table(
        spark,
        [("a", "same"), ("b", "same same"), ("c", "same")],
        "lang string, text string",
    )
    assert (
        identify_language(documents(spark, ["same"]), train_language_filters(train_df))
        .first()
        .lang_pred
        == "b"
    )


def test_scores_correct_for_false_positives_of_saturated_filter(spark):
    rng = random.Random(13)
    filters = train_language_filters(
        table(
            spark,
            [("own", " ".join(random_words(rng, 900)))],
            "lang string, text string",
        )
    )
    noise = (np.random.default_rng(0).random(filters.table.shape) < 0.95).astype(
        np.uint8
    )
    combined_table = filters.table | noise << 1
    fp_rates = np.append(filters.false_positive_rates, noise.mean() ** 3)
    text = pa.array(
        [
            " ".join(
                random_words(rng, 300)
                + random_words(rng, 300, "xy zq wv jc hx qq yz vw")
            )
        ]
    )
    assert LanguageFilters(("own", "crowded"), combined_table, fp_rates).measure(text)[
        0
    ].to_pylist() == ["own"]
    assert LanguageFilters(("own", "crowded"), combined_table, 0 * fp_rates).measure(
        text
    )[0].to_pylist() == ["crowded"]
