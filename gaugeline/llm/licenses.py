"""Licence detection with an exact set-similarity join, using only built-in functions.

Texts are split into *blocks*, and a block matches a template if it contains enough of the
template's distinct words. The join follows Xiao et al., "Efficient similarity joins for near
duplicate detection" (2008). Words are sorted by block frequency across the corpus, rarest first,
and three filters prune pairs that cannot reach the minimum overlap before verification:

* prefix: the block must contain one of the template's first few words, as only a limited number
  may be missing;
* length: the block must have enough words from the template vocabulary to reach the overlap;
* position: from their first common word on, both must have enough words left to reach it.

Words outside the template vocabulary do not affect containment, so they are dropped early and no
text is shuffled.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.binding import let
from gaugeline.llm.corpus import ascii_lower, literal_table, prepare_texts
from gaugeline.llm.license_templates import PHRASES, TEMPLATES
from gaugeline.llm.scratch import materialize_for_application, scratch_space
from gaugeline.workspace import materialize

# Digits, lowercase letters and all non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# A newline ends a block after a sentence or before a blank line, so wrapped notices are not split.
BLOCK_END_PATTERN = r"\n(?:(?<=[.!?]\n)|(?<=[.!?]\r\n)|(?=[ \t\r]*\n))"

LicenseTexts = Sequence[tuple[str, str]]


def scan_licenses(
    docs: DataFrame,
    templates: LicenseTexts = TEMPLATES,
    phrases: LicenseTexts = PHRASES,
    percent: int = 90,
) -> DataFrame:
    """Label each document with the licences that it names or quotes.

    Null or empty text has no words and no labels, and long text is scanned in full. Tied templates
    are all reported. Rows with a null id are dropped, duplicate rows count once, other columns are
    ignored, and empty input returns no rows.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        templates: ``(label, text)`` pairs to match by containment.
        phrases: ``(label, phrase)`` pairs to match as consecutive words.
        percent: Minimum percentage of a template's distinct words that a block must contain.

    Returns:
        One row per document with ``doc_id`` and ``n_words``; ``n_base``, the number of phrase
        matches; ``first_word`` and ``last_word``, the start positions of the first and last of
        those; ``base_labels``, their labels; ``labels``, which adds the template labels; ``score``,
        1 for a phrase match and otherwise the highest containment, or 0; and all template
        ``matches`` as ``block``, ``template``, ``label`` and ``containment``. A match adds no label
        if another match in the block covers a strict superset of its words, as the Lesser GPL does
        for the GPL.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    word_sets = [(label, set(tokenize(text))) for label, text in templates]
    vocabulary = sorted(set().union(*(words for _, words in word_sets)))
    with scratch_space(docs.sparkSession):
        scanned = materialize(_scan_texts(prepare_texts(docs), vocabulary, phrases))
        blocks = scanned.select(
            "doc_id", F.posexplode("blocks").alias("block", "words")
        )
        matches = _match_templates(blocks, word_sets, percent)
        return materialize_for_application(_summarize(scanned.drop("blocks"), matches))


def tokenize(text: str) -> list[str]:
    """Split a template or phrase into words, lowercasing ASCII letters."""
    words = re.findall(WORD_PATTERN, text.encode().lower().decode())
    if not words:
        raise ValueError(f"{text!r} has no words")
    return words


def _scan_texts(
    texts: DataFrame, vocabulary: Sequence[str], phrases: LicenseTexts
) -> DataFrame:
    """Extract the word count, phrase positions and each block's vocabulary words in one pass."""
    blocks = F.transform(
        F.split(ascii_lower("text"), BLOCK_END_PATTERN),
        lambda block: F.regexp_extract_all(block, F.lit(WORD_PATTERN), 0),
    )
    filtered_blocks = F.transform(
        "blocks",
        lambda block: F.array_distinct(F.filter(block, lambda w: w.isin(vocabulary))),
    )
    empty_array = F.array().cast("array<struct<start: int, label: string>>")
    phrase_positions = let(
        F.col("words"),
        lambda words: F.concat(
            empty_array, *(_find_phrase_positions(words, *phrase) for phrase in phrases)
        ),
    )
    return (
        texts.select("doc_id", blocks.alias("blocks"))
        .withColumn("words", F.flatten("blocks"))
        .select(
            "doc_id",
            F.size("words").alias("n_words"),
            phrase_positions.alias("places"),
            filtered_blocks.alias("blocks"),
        )
    )


def _find_phrase_positions(words: Column, label: str, phrase: str) -> Column:
    phrase_words = tokenize(phrase)

    def match_at(word: Column, pos: Column) -> Column:
        is_match = (word == phrase_words[0]) & (
            F.slice(words, pos + 1, len(phrase_words)) == F.lit(phrase_words)
        )
        return F.when(
            is_match, F.struct(pos.alias("start"), F.lit(label).alias("label"))
        )

    is_candidate = F.array_contains(words, max(phrase_words, key=len))
    return F.when(
        is_candidate, F.array_compact(F.transform(words, match_at))
    ).otherwise(F.array())


def _match_templates(
    blocks: DataFrame, word_sets: Sequence[tuple[str, set[str]]], percent: int
) -> DataFrame:
    """Return the block-template pairs that meet the threshold, with their ``common`` words."""
    # Safe to collect: at most one row per template word, regardless of corpus size.
    counts = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )

    def sort_by_frequency(words: set[str]) -> list[str]:
        return sorted(words, key=lambda word: (counts.get(word, 0), word))

    entries = []
    for template_id, (label, words) in enumerate(word_sets):
        sorted_words, min_overlap = sort_by_frequency(words), -(
            -percent * len(words) // 100
        )
        prefix = sorted_words[: len(sorted_words) - min_overlap + 1]
        entries += [
            (word, pos, template_id, label, min_overlap, sorted_words)
            for pos, word in enumerate(prefix)
        ]
    prefix_index = literal_table(
        blocks.sparkSession,
        entries,
        "word string, at int, template int, label string, needed int, wanted array<string>",
    )
    global_order = F.lit(sort_by_frequency(set(counts))).cast("array<string>")
    prefix_words = sorted({entry[0] for entry in entries})
    return (
        blocks.filter(F.exists("words", lambda word: word.isin(prefix_words)))
        .withColumn("words", F.array_intersect(global_order, "words"))
        .select("*", F.posexplode("words").alias("place", "word"))
        .join(prefix_index, "word")
        .filter("size(words) >= needed")
        .filter("least(size(words) - place, size(wanted) - at) >= needed")
        .withColumn("common", F.array_intersect("words", "wanted"))
        # Deduplicate pairs that share several prefix words by keeping the row for the first one.
        .filter("size(common) >= needed AND get(common, 0) = word")
        .withColumn("containment", F.size("common") / F.size("wanted"))
        .select("doc_id", "block", "template", "label", "containment", "common")
    )


def _summarize(scanned: DataFrame, matches: DataFrame) -> DataFrame:
    def is_subsumed(match: Column) -> Column:
        return F.exists(
            "found",
            lambda other: (F.size(other.common) > F.size(match.common))
            & (F.size(F.array_except(match.common, other.common)) == 0),
        )

    match = F.struct("block", "template", "label", "containment", "common")
    per_block = matches.groupBy("doc_id", "block").agg(
        F.collect_list(match).alias("found")
    )
    output_matches = F.transform("found", lambda match: match.dropFields("common"))
    labels = F.filter("found", lambda match: ~is_subsumed(match))["label"]
    per_document = per_block.groupBy("doc_id").agg(
        F.sort_array(F.flatten(F.collect_list(output_matches))).alias("matches"),
        F.flatten(F.collect_set(labels)).alias("found"),
    )
    return scanned.join(per_document, "doc_id", "left").selectExpr(
        "doc_id",
        "bigint(n_words) AS n_words",
        "bigint(size(places)) AS n_base",
        "bigint(array_min(places.start)) AS first_word",
        "bigint(array_max(places.start)) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(places.label, nvl(found, array()))), ',') AS labels",
        "if(n_base > 0, 1D, nvl(array_max(matches.containment), 0D)) AS score",
        "nvl(matches, array()) AS matches",
    )
