"""Score toxicity with a weighted lexicon, using Aho-Corasick matching after normalizing homoglyphs and leetspeak."""

import heapq
import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from txwatch.llm.batches import map_texts, measure_text
from txwatch.llm.corpus import sample_labelled_documents
from txwatch.workspace import short_lived

REJECT_THRESHOLD = 0.5
# Harmless phrases containing a word that lexicons commonly flag.
ALLOWED_PHRASES = (
    "trash can",
    "trash bag",
    "trash bin",
    "pond scum",
    "soap scum",
    "clown fish",
    "idiot proof",
)

# Map Cyrillic and Greek homoglyphs to Latin letters, and remove zero-width characters.
_HOMOGLYPHS = {
    **str.maketrans("авекмнорстухѕіјԁԛԝ", "abekmhopctyxsijdqw"),
    **str.maketrans("αβεζηικνορτυχ", "abeznikvoptux"),
    **dict.fromkeys([0x00AD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF]),
}
# Digits and symbols used in place of letters. "1" stands for either "i" or "l".
_LEET_SUBSTITUTIONS = str.maketrans("0345789@$!|", "oeastbgas11")
_LEET_RUN_PATTERN = re.compile(r"[0-9@$!|]+")
_WORD_PATTERN = re.compile(r"[^\W_]+")
_STEM_LENGTHS = range(4, 8)
_MAX_TERM_LENGTH = 40
_SKETCH_SIZE = 16
_CREDIT_DECAY = 2 / 3
_LENGTH_PRIORS = (200, 50, 800)


def fold(text: str) -> list[str]:
    """Split a text into lowercase words, normalizing homoglyphs and leetspeak."""
    normalized = (
        text.lower()
        if text.isascii()
        else unicodedata.normalize("NFKC", text).lower().translate(_HOMOGLYPHS)
    )
    return _WORD_PATTERN.findall(_LEET_RUN_PATTERN.sub(_decode_leet_run, normalized))


def _decode_leet_run(match: re.Match) -> str:
    """Decode leetspeak within a word. At a word boundary, treat "!", "|", "@" and "$$$" as punctuation."""
    run, text = match[0], match.string
    n_adjacent_letters = (
        text[match.start() - 1 : match.start()].isalpha()
        + text[match.end() : match.end() + 1].isalpha()
    )
    if n_adjacent_letters == 1:
        run = run.strip("!|@").replace("$$$", " ")
    return run.translate(_LEET_SUBSTITUTIONS) if n_adjacent_letters else run


def _normalize_i_lookalikes(text: str) -> str:
    return text.replace("l", "i").replace("1", "i")


@dataclass(frozen=True)
class Lexicon:
    """Terms with positive weights. A term is a word or phrase, or a stem if it ends in ``*``.

    A text's density is its total match weight divided by the sum of its word count and ``length_prior``.
    Each word counts once, for its highest-weighted term, and matches within ``exceptions`` are ignored. The
    score increases from 0 towards 1 with the density and is 0.5 at ``critical_density``.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ALLOWED_PHRASES
    critical_density: float = 0.002
    length_prior: int = 50

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        entries = defaultdict(list)
        for term, weight in [
            *self.weights.items(),
            *((phrase, None) for phrase in self.exceptions),
        ]:
            if words := fold(term):
                pattern = " " + " ".join(words) + ("" if term.endswith("*") else " ")
                entries[_normalize_i_lookalikes(pattern)].append((pattern, weight))
        automaton = ahocorasick.Automaton()
        for key, variants in entries.items():
            automaton.add_word(key, variants)
        automaton.make_automaton()
        return automaton

    def match(self, words: list[str]) -> list[float]:
        """Return the weight of each match in ``words``, which must be normalized by ``fold``."""
        text = f" {' '.join(words)} "
        weights_by_offset = defaultdict(float)
        allowed_offsets = set()
        for end, variants in (
            self._automaton.iter(_normalize_i_lookalikes(text))
            if len(self._automaton)
            else ()
        ):
            for pattern, weight in variants:
                start = end + 1 - len(pattern)
                if any(
                    actual not in (expected, "1")
                    for actual, expected in zip(text[start : end + 1], pattern)
                ):
                    continue
                if weight is None:
                    allowed_offsets.update(range(start, end))
                else:
                    weights_by_offset[start] = max(weights_by_offset[start], weight)
        return [
            weight
            for start, weight in weights_by_offset.items()
            if start not in allowed_offsets
        ]

    def measure(self, texts: pa.StringArray) -> tuple:
        (n_matches, n_words), total_weights = np.zeros(
            (2, len(texts)), np.int64
        ), np.zeros(len(texts))
        for row, words in enumerate(map(fold, np.asarray(texts))):
            weights = self.match(words)
            n_matches[row], total_weights[row], n_words[row] = (
                len(weights),
                sum(weights),
                len(words),
            )
        densities = total_weights / np.maximum(n_words + self.length_prior, 1)
        return (
            densities / (densities + self.critical_density),
            n_matches,
            total_weights,
            n_words,
        )


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 if empty), ``n_matches``, ``weight`` and ``n_words``, keeping duplicate rows."""
    return docs.select("doc_id", _toxicity_column(docs, lexicon).alias("found")).select(
        "doc_id", "found.*"
    )


def drop_toxic(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Keep rows that score below ``REJECT_THRESHOLD``. Preserves all columns and does not shuffle."""
    return docs.where(_toxicity_column(docs, lexicon)["score"] < REJECT_THRESHOLD)


def _toxicity_column(docs: DataFrame, lexicon: Lexicon) -> Column:
    return measure_text(
        docs.sparkSession,
        lexicon.measure,
        "score double, n_matches long, weight double, n_words long",
    )


@short_lived()
def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 20_000,
    max_candidates: int = 20_000,
    min_documents: int = 3,
    min_precision: float = 0.75,
) -> Lexicon:
    """Learn terms, weights and length normalization from a sample of ``max_documents`` labelled by ``labels.toxic``.

    A word or stem is a candidate if it occurs in at least ``min_documents`` toxic texts and its weight (the smoothed
    fraction of texts containing it that are toxic) is at least ``min_precision``. Terms are selected from the
    ``max_candidates`` most frequent candidates to cover the toxic texts. Without toxic examples the lexicon is empty.
    """
    sample = sample_labelled_documents(docs, labels, "toxic", max_documents)
    candidates = (
        map_texts(sample, _count_terms, "term string, toxic long, total long")
        .groupBy("term")
        .agg(
            F.sum("toxic").alias("toxic"),
            (F.sum("toxic") / (F.sum("total") + 1)).alias("weight"),
        )
        .where((F.col("toxic") >= min_documents) & (F.col("weight") >= min_precision))
        .orderBy(F.desc("toxic"), "term")
        .limit(max_candidates)
    )
    weights = {row.term: row.weight for row in candidates.collect()}
    schema = "doc_id long, terms array<string>, sketch array<long>"
    examples = map_texts(
        sample.where("label"),
        partial(_extract_terms_and_sketches, set(weights)),
        schema,
    ).collect()
    lexicon = Lexicon(
        {
            term: weights[term]
            for term in _select_covering_terms(sorted(examples), weights)
        }
    )
    scored = (
        sample.select("label", _toxicity_column(sample, lexicon).alias("found"))
        .select("label", "found.*")
        .toArrow()
    )
    return _calibrate_lexicon(
        lexicon, *(np.asarray(scored[name]) for name in ("weight", "n_words", "label"))
    )


def _extract_terms(text: str) -> set[str]:
    words = {word for word in fold(text) if len(word) <= _MAX_TERM_LENGTH}
    return words | {
        word[:length] + "*"
        for length in _STEM_LENGTHS
        for word in words
        if len(word) >= length
    }


def _count_terms(batch: pa.RecordBatch) -> tuple:
    toxic_counts, total_counts = Counter(), Counter()
    for terms, label in zip(
        map(_extract_terms, np.asarray(batch["text"])), np.asarray(batch["label"])
    ):
        total_counts.update(terms)
        if label:
            toxic_counts.update(terms)
    return (
        list(total_counts),
        [toxic_counts.get(term, 0) for term in total_counts],
        list(total_counts.values()),
    )


def _extract_terms_and_sketches(wanted: set[str], batch: pa.RecordBatch) -> tuple:
    texts = np.asarray(batch["text"])
    return (
        batch["doc_id"],
        [list(_extract_terms(text) & wanted) for text in texts],
        list(map(_minhash_sketch, texts)),
    )


def _minhash_sketch(text: str) -> list[int]:
    """Return a bottom-k MinHash sketch of the text's four-word shingles. Near-duplicates share most of its hashes."""
    words = fold(text)
    shingles = {
        " ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))
    }
    return heapq.nsmallest(
        _SKETCH_SIZE, (xxh32_intdigest(shingle.encode()) for shingle in shingles)
    )


def _select_covering_terms(examples: list[Row], weights: dict[str, float]) -> list[str]:
    """Greedily select terms by weighted coverage of the toxic texts, until the marginal gain is too small.

    Near-duplicates share one text's credit, and a text's credit decays with each selected term that covers it. This
    excludes benign words that recur in toxic texts by chance. A word and its stem are never both credited
    for the same text, and ties go to the longer term.
    """
    hash_counts = Counter(value for example in examples for value in example.sketch)
    credit = np.array(
        [
            1 / np.median([hash_counts[value] for value in example.sketch])
            for example in examples
        ]
    )
    postings, selected_terms = defaultdict(set), []
    for index, example in enumerate(examples):
        for term in example.terms:
            postings[term].add(index)

    def get_eligible_examples(term: str) -> list[int]:
        related_terms = (
            other
            for other in selected_terms
            if _stem_matches(other, term) or _stem_matches(term, other)
        )
        return sorted(
            postings[term].difference(*(postings[other] for other in related_terms))
        )

    def compute_priority(term: str) -> tuple[float, int, str]:
        return (
            -weights[term] * credit[get_eligible_examples(term)].sum(),
            -len(term.rstrip("*")),
            term,
        )

    # Raise the minimum gain with the sample size, since more words recur by chance in larger samples.
    min_gain = math.log10(max(len(examples), 100)) - 1
    heap = sorted(map(compute_priority, postings))
    while heap and -heap[0][0] >= min_gain:
        term = heap[0][2]
        if (priority := compute_priority(term)) == heap[0]:
            credit[get_eligible_examples(term)] *= _CREDIT_DECAY
            selected_terms.append(heapq.heappop(heap)[2])
        else:
            heapq.heapreplace(heap, priority)
    return selected_terms


def _stem_matches(stem: str, term: str) -> bool:
    return stem.endswith("*") and term.startswith(stem[:-1])


def _calibrate_lexicon(
    lexicon: Lexicon, weights: np.ndarray, n_words: np.ndarray, is_toxic: np.ndarray
) -> Lexicon:
    """Grid-search for a length prior and density threshold whose error count is within noise of the minimum.

    Prefers a low threshold among those that qualify, since unseen texts match fewer of the learned terms.
    """
    thresholds = np.linspace(0, 0.02, 401)[1:]
    errors = {
        prior: np.array(
            [
                np.count_nonzero((weights >= threshold * (n_words + prior)) != is_toxic)
                for threshold in thresholds
            ]
        )
        for prior in _LENGTH_PRIORS
    }
    min_errors = min(counts.min() for counts in errors.values())
    max_allowed_errors = min_errors + math.sqrt(min_errors)
    prior = next(prior for prior in errors if errors[prior].min() <= max_allowed_errors)
    threshold = np.quantile(thresholds[errors[prior] <= max_allowed_errors], 0.25)
    return replace(lexicon, length_prior=prior, critical_density=float(threshold))
