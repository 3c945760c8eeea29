"""Language identification by hierarchical classification.

A text is first assigned to a language family, and then to a language within it. Both stages use
voting among one-vs-one linear support vector machines (SVMs) on hashed byte n-grams, so the SVMs
that separate similar languages spend no capacity on distant ones (Goutte, Léger and Carpuat,
"The NRC system for discriminating similar languages", 2014). Each SVM trains in its own task.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.llm.batches import Columns, rows_to_columns, map_batches, values
from gaugeline.llm.corpus import literal_table, prepare_texts

UNDETERMINED = "und"

# ISO 639-1 codes of closely related languages. Any other language forms its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "dravidian": "kn ml ta te",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indic": "bn gu hi mr ne pa ur",
    "iranian": "fa ku ps tg",
    "malayic": "id jv ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
}

_LETTER_PATTERN = r"\p{L}"
_FEATURE_BITS = 14
_MAX_NGRAM_LENGTH = 4
_CHUNK_BYTES = 1 << 20
_SNIPPET_WORDS = (3, 10)
_STEEPNESS = 4
_LETTER_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
)

Features = tuple[np.ndarray, np.ndarray]


def extract_features(text: str) -> Features:
    """Return the square roots of the text's hashed n-gram counts as a sparse unit vector."""
    words = text.lower().encode().translate(_LETTER_TRANSLATION_TABLE).split()
    data = np.frombuffer(b" ".join([b"", *words, b""]) or b" ", np.uint8)
    counts = np.zeros(1 << _FEATURE_BITS, np.int64)
    for start in range(0, len(data), _CHUNK_BYTES):
        codes = data[start : start + _CHUNK_BYTES + _MAX_NGRAM_LENGTH - 1].astype(
            np.uint32
        )
        ngrams = [codes]
        for offset in range(1, _MAX_NGRAM_LENGTH):
            ngrams.append(ngrams[-1][:-1] << 8 | codes[offset:])
        hashed = np.concatenate([ngram[:_CHUNK_BYTES] for ngram in ngrams]) * 0x9E3779B1
        counts += np.bincount(hashed >> (32 - _FEATURE_BITS), minlength=len(counts))
    indices = np.flatnonzero(counts > 0)
    return indices, np.sqrt(counts[indices] / counts.sum()).astype(np.float32)


def train_svm(
    examples: Sequence[Features],
    labels: Sequence[int],
    cost: float = 1.0,
    epochs: int = 8,
) -> np.ndarray:
    """Fit a linear SVM with squared hinge loss by dual coordinate descent and return its weights.

    Follows Hsieh et al., "A dual coordinate descent method for large-scale linear SVM" (2008).
    """
    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    duals = [0.0] * len(labels)
    ridge = 1 / (2 * cost)
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        for i in rng.permutation(len(labels)).tolist():
            indices, feature_values = examples[i]
            gradient = (
                labels[i] * float(weights[indices] @ feature_values)
                - 1
                + ridge * duals[i]
            )
            if delta := max(-gradient / (1 + ridge), -duals[i]):
                duals[i] += delta
                weights[indices] += delta * labels[i] * feature_values
    return weights


@dataclass(frozen=True)
class OneVsOneClassifier:
    """A multiclass classifier with one row of ``weights`` per pair of ``labels``, in order."""

    labels: Sequence[str]
    weights: np.ndarray

    def decide(self, features: Features) -> tuple[str, float]:
        """Return the label with the most pairwise votes and a confidence from its lowest margin."""
        if len(self.labels) == 1:
            return self.labels[0], 1.0
        indices, feature_values = features
        margins = {label: [] for label in self.labels}
        pair_margins = (self.weights.take(indices, axis=1) @ feature_values).tolist()
        for (positive, negative), margin in zip(
            combinations(self.labels, 2), pair_margins, strict=True
        ):
            margins[positive].append(margin)
            margins[negative].append(-margin)
        scores = {
            label: (sum(m > 0 for m in label_margins), sum(label_margins))
            for label, label_margins in margins.items()
        }
        best_label = max(self.labels, key=scores.get)
        return (
            best_label,
            float(1 + np.tanh(_STEEPNESS * min(margins[best_label]) / 2)) / 2,
        )


@dataclass(frozen=True)
class LanguageClassifier:
    """A two-stage model: a family classifier, then one language classifier per family."""

    families: OneVsOneClassifier
    languages: Mapping[str, OneVsOneClassifier]

    def classify(self, text: str | None) -> tuple[str, float]:
        """Return the predicted language and confidence score for a single text."""
        if not text or not self.languages:
            return UNDETERMINED, 0.0
        features = extract_features(text)
        family, family_confidence = self.families.decide(features)
        language, language_confidence = self.languages[family].decide(features)
        return language, family_confidence * language_confidence


def identify_languages(docs: DataFrame, classifier: LanguageClassifier) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each document.

    Prediction uses the full text and nothing else. The score is the product of both stages'
    confidences, each of which is 0.5 on an exact tie; ties are broken alphabetically. The result is
    ``und`` and 0 if the text is null or has no letters, or if the classifier has no languages. Rows
    with a null id are dropped, duplicate rows count once, other columns are ignored, and empty
    input returns no rows.
    """

    def predict(batch: pa.RecordBatch) -> Columns:
        return [
            batch["doc_id"],
            *rows_to_columns(map(classifier.classify, values(batch["text"]))),
        ]

    valid_text = F.when(F.col("text").rlike(_LETTER_PATTERN), F.col("text")).alias(
        "text"
    )
    texts = prepare_texts(docs).select("doc_id", valid_text)
    return map_batches(texts, predict, "doc_id bigint, lang_pred string, score double")


def train_classifier(
    labelled_docs: DataFrame,
    sample_per_language: int = 1000,
    families: Mapping[str, str] = FAMILIES,
) -> LanguageClassifier:
    """Train a classifier on documents with a non-null ``lang`` and at least one letter in ``text``.

    Args:
        labelled_docs: DataFrame with ``doc_id``, ``text`` and ``lang`` columns.
        sample_per_language: Maximum number of training documents per language. Those with the
            lowest id hashes are used, both in full and as two snippets to cover short texts.
        families: The space-separated language codes of each family.
    """
    texts = prepare_texts(labelled_docs, F.col("lang").cast("string")).dropna(
        subset="lang"
    )
    sample_window = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    candidates = texts.filter(F.col("text").rlike(_LETTER_PATTERN))
    doc_counts = dict(candidates.groupBy("lang").count().collect())
    family_by_language = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    members = defaultdict(list)
    for language in sorted(doc_counts):
        members[family_by_language.get(language, f"only {language}")].append(language)

    # Each SVM separates two lists of languages: two families, or two languages of one family.
    family_names = sorted(members)
    class_groups = [[members[name] for name in family_names]]
    class_groups += [
        [[language] for language in members[name]] for name in family_names
    ]
    pair_groups = [list(combinations(classes, 2)) for classes in class_groups]
    assignments = [
        (language, pair_id, sign)
        for pair_id, classes in enumerate(
            pair for pairs in pair_groups for pair in pairs
        )
        for class_languages, sign in zip(classes, (1, -1), strict=True)
        for language in class_languages
    ]
    spark = labelled_docs.sparkSession
    # Downsample by hash first to avoid skew: no task should get all texts of a common language.
    sample_fractions = [
        (language, (2 * sample_per_language + 100) / count)
        for language, count in doc_counts.items()
    ]
    sample = (
        candidates.join(
            literal_table(spark, sample_fractions, "lang string, share double"), "lang"
        )
        .filter(F.xxhash64("doc_id") / 2.0**64 + 0.5 <= F.col("share"))
        .withColumn("place", F.row_number().over(sample_window))
        .filter(F.col("place") <= sample_per_language)
    )
    examples = map_batches(
        sample,
        _build_examples,
        "lang string, place int, slots array<int>, amounts array<float>",
    )
    svms = (
        examples.join(
            literal_table(spark, assignments, "lang string, duel int, sign int"), "lang"
        )
        .groupBy("duel")
        .applyInArrow(_train_pairwise_svm, "duel int, weights binary")
    )
    svm_weights = iter(
        np.frombuffer(weights, np.float32) for _, weights in sorted(svms.collect())
    )
    family_weights, *language_weights = (
        np.array([next(svm_weights) for _ in pairs]) for pairs in pair_groups
    )
    language_classifiers = {
        name: OneVsOneClassifier(members[name], w)
        for name, w in zip(family_names, language_weights, strict=True)
    }
    return LanguageClassifier(
        OneVsOneClassifier(family_names, family_weights), language_classifiers
    )


def _build_examples(batch: pa.RecordBatch) -> Columns:
    rows = []
    for row in batch.to_pylist():
        words = row["text"].split()
        snippets = [
            " ".join(words[len(words) // size :][:size]) for size in _SNIPPET_WORDS
        ]
        for variant, text in enumerate([row["text"], *snippets]):
            sort_key = row["place"] * (len(snippets) + 1) + variant
            indices, feature_values = extract_features(text)
            rows.append(
                (row["lang"], sort_key, indices.astype(np.int32), feature_values)
            )
    return rows_to_columns(rows)


def _train_pairwise_svm(examples: pa.Table) -> pa.Table:
    examples = examples.sort_by([("lang", "ascending"), ("place", "ascending")])
    vectors = zip(
        examples["slots"].to_numpy(), examples["amounts"].to_numpy(), strict=True
    )
    weights = train_svm(list(vectors), examples["sign"].to_pylist())
    return pa.table({"duel": examples["duel"][:1], "weights": [weights.tobytes()]})
