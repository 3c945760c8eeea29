"""Tests for sentence deduplication against hand-written and brute-force expected results."""

from random import Random

from gaugeline.llm.sentence_dedup import SpanRule, remove_repeated_sentences
from tests.llm.corpora import collect_by_id, documents, prose, with_dirty_data


def test_splits_sentences_on_terminal_punctuation_and_line_breaks():
    text = ' One. "Two!"  Version 2.0 (three?) Four\r\n\n五。六 seven'
    sentences = [span_text for _, _, span_text in SpanRule(1, 1, 1).spans(text)]
    assert sentences == [
        "One.",
        '"Two!"',
        "Version 2.0 (three?)",
        "Four",
        "五。",
        "六 seven",
    ]


def test_removes_only_later_occurrences_of_spans_meeting_min_length(spark):
    passage = prose("passage", 60)
    intra_doc_passage = prose("own", 30)
    unpunctuated = prose(0, 55).replace(".", "")
    long_text = prose("long", 30_000)
    texts = {
        1: f"Start. {passage} End.",
        2: f"Before.\n{passage.replace(' ', '  ')}\nAfter.",
        3: f"{intra_doc_passage} Between. {intra_doc_passage}",
        4: "Yes. No. Maybe. Fine.",
        5: "Yes. No. Maybe. Fine.",
        6: f"One.\n{unpunctuated}",
        7: f"Two.\n{unpunctuated}",
        8: f"{long_text} {passage}",
        9: "",
        10: None,
    }
    changed = {
        2: "Before.\nAfter.",
        3: f"{intra_doc_passage} Between. ",
        7: "Two.\n",
        8: f"{long_text} ",
    }
    expected = {doc_id: (text or "", 0, 0) for doc_id, text in texts.items()}
    expected |= {
        doc_id: (deduped, len(texts[doc_id]) - len(deduped), 1)
        for doc_id, deduped in changed.items()
    }

    result = remove_repeated_sentences(with_dirty_data(documents(spark, texts)))
    assert collect_by_id(result, "text", "n_removed", "n_spans") == expected


def test_repetitive_corpus_matches_brute_force(large_spark):
    rng = Random(3)
    sentence_pool = [f"{prose(seed, 9)}!\n" for seed in range(9)]
    sentences_by_doc = {
        doc_id: rng.choices(sentence_pool, k=rng.randrange(12)) for doc_id in range(150)
    }
    seen, expected = set(), {}
    for doc_id, sentences in sentences_by_doc.items():
        duplicate_indices = set()
        for i in range(len(sentences) - 2):
            if tuple(sentences[i : i + 3]) in seen:
                duplicate_indices |= {i, i + 1, i + 2}
            seen.add(tuple(sentences[i : i + 3]))
        expected[doc_id] = "".join(
            text for i, text in enumerate(sentences) if i not in duplicate_indices
        )

    docs = documents(
        large_spark,
        {doc_id: "".join(sentences) for doc_id, sentences in sentences_by_doc.items()},
    )
    assert collect_by_id(remove_repeated_sentences(docs), "text") == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_sentences(documents(spark, {})).collect() == []


def sentence(seed, n_words: int) -> str:
    return prose(seed, n_words).replace(".", "") + ". "


def test_removes_short_duplicate_sentences_following_a_long_duplicate(spark):
    short_ending = sentence("a", 12) + sentence("b", 45) + sentence("c", 4)
    pair = sentence("d", 35) + sentence("e", 3)
    prefix = sentence("f", 32) + sentence("g", 3) + sentence("h", 4)
    texts = {
        1: short_ending,
        2: short_ending,
        3: pair,
        4: pair,
        5: f"{prefix}One.",
        6: f"{prefix}Two.",
    }
    result = remove_repeated_sentences(documents(spark, texts))
    assert collect_by_id(result, "text") == texts | {2: "", 4: "", 6: "Two."}


def test_deduplicates_passages_over_fifty_words_regardless_of_sentence_count(
    large_spark,
):
    texts, expected = {}, {}
    cases = [(16, [9, 3, 6], 17), (24, [2], 25), (16, [9, 3, 6], 16)]
    for doc_id, (prefix_words, sentence_lengths, suffix_words) in enumerate(cases):
        prefix = sentence(f"a{doc_id}", prefix_words)
        suffix = sentence(f"z{doc_id}", suffix_words).rstrip(". ")
        full_sentences = "".join(
            sentence(f"{doc_id}-{n_words}", n_words) for n_words in sentence_lengths
        )
        texts[doc_id] = f"One {prefix}{full_sentences}{suffix} here."
        texts[10 + doc_id] = f"Two {prefix}{full_sentences}{suffix} there."
        if prefix_words + sum(sentence_lengths) + suffix_words > 50:
            expected[10 + doc_id] = f"Two {prefix}{suffix} there."
    unpunctuated = prose("unbroken", 51).replace(".", "")
    texts[20], expected[20] = (
        f"A {unpunctuated} b {unpunctuated} c.",
        f"A {unpunctuated} b c.",
    )

    result = remove_repeated_sentences(documents(large_spark, texts))
    assert collect_by_id(result, "text") == texts | expected


def test_word_ngram_dedup_matches_brute_force(spark):
    rng, seen, expected = Random(5), set(), {}
    words_by_doc = {
        doc_id: rng.choices("abc", k=rng.randrange(40)) for doc_id in range(100)
    }
    words_by_doc[100] = ["d"] * 9
    for doc_id, words in words_by_doc.items():
        duplicate_indices = set()
        for i in range(len(words) - 7):
            if tuple(words[i : i + 8]) in seen:
                duplicate_indices.update(range(i, i + 8))
            seen.add(tuple(words[i : i + 8]))
        expected[doc_id] = [
            word for i, word in enumerate(words) if i not in duplicate_indices
        ]

    docs = documents(
        spark, {doc_id: " ".join(words) for doc_id, words in words_by_doc.items()}
    )
    result = collect_by_id(
        remove_repeated_sentences(docs, SpanRule(passage_words=8)), "text"
    )
    assert {doc_id: text.split() for doc_id, text in result.items()} == expected


def test_characters_count_as_words_in_a_script_without_spaces(spark):
    # Synthetic text: three sentences of ten arbitrary Han characters each.
    passage = "".join(chr(0x4E00 + 7 * i) + "。" * (i % 10 == 9) for i in range(30))
    texts = {
        1: f"甲。{passage}",
        2: f"乙。{passage}丙。",
        3: "是。不。好。",
        4: "是。不。好。",
    }
    result = remove_repeated_sentences(documents(spark, texts))
    assert collect_by_id(result, "text") == texts | {2: "乙。丙。"}
