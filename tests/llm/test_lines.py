"""Tests for fuzzy line deduplication against brute-force results."""

import random
from collections import Counter
from itertools import combinations, compress

import pytest
import regex

from barloom.llm.lines import (
    MAX_BROADCAST_BYTES,
    _distinct_lines,
    _find_shared_ngrams,
    _verified,
    deduplicate_lines,
    drop_repeated_lines,
)
from barloom.llm.runtime import stored
from barloom.operators.sizing import fits_broadcast
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpus import (
    TEXT_SCHEMA,
    components,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    generate_words,
)


def _tokenize(line):
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, word_a in enumerate(a, 1):
        previous, row = row, [i]
        for j, word_b in enumerate(b):
            row.append(
                min(previous[j] + (word_a != word_b), previous[j + 1] + 1, row[j] + 1)
            )
    return row[-1]


def brute_force_line_dedup(rows, percent=80):
    """Yield the expected deduplication output by comparing every pair of distinct lines."""
    first_pos = {}
    for doc_id, text in sorted(rows):
        for line_number, line in enumerate((text or "").split("\n")):
            first_pos.setdefault(_tokenize(line), (doc_id, line_number))
    bags = {
        line: {(word, i) for word, n in Counter(line).items() for i in range(n)}
        for line in first_pos
        if line
    }

    def is_similar(a, b):
        max_length = max(len(a), len(b))
        max_edits = max_length * (100 - percent) // 100
        # Each word missing from the other line costs an edit, which gives a lower bound on the edit distance.
        return (
            max_length - len(bags[a] & bags[b]) <= max_edits
            and _edit_distance(a, b) <= max_edits
        )

    roots = components(
        first_pos.values(),
        [
            (first_pos[a], first_pos[b])
            for a, b in combinations(bags, 2)
            if is_similar(a, b)
        ],
    )
    for doc_id, text in rows:
        lines = [] if text is None else text.split("\n")
        keep_mask = [
            not words or roots[first_pos[words]] == (doc_id, i)
            for i, words in enumerate(map(_tokenize, lines))
        ]
        kept_lines = list(compress(lines, keep_mask))
        yield doc_id, len(lines), len(lines) - len(kept_lines), (
            None if text is None else "\n".join(kept_lines)
        )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    footer = generate_text(rng, 8)
    base = generate_text(rng, 70)
    words = generate_words(rng, 20)
    chain = [generate_text(rng, 60)]
    lines = [replace_random_words(rng, base, rng.randrange(3)) for _ in range(40)] + [
        generate_text(rng, 12) for _ in range(60)
    ]
    for _ in range(25):
        chain.append(replace_random_words(rng, chain[-1], 1))
    # Permutations of the same words. Each matches only its near-duplicate with the first two words swapped.
    for _ in range(6):
        permutation = rng.sample(words, len(words))
        lines += " ".join(permutation), " ".join(
            [permutation[1], permutation[0], *permutation[2:]]
        )
    lines += [
        *chain,
        *[footer] * 50,
        f" {footer.upper()}!\r",
        "",
        "",
        "---",
        "---",
        "Größe 1",
        "größe, 1",
        "größe 2",
    ]
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 6]) for start in range(0, len(lines), 6)]
    return list(enumerate([f"{footer}\n{footer}", *texts, None, "", "\n"]))


def test_evenly_spaced_edits_match_up_to_threshold_across_line_lengths(frame):
    rng, rows, expected = random.Random(2), [], []
    for n_words in (20, 40, 57, 100, 5000):
        for n_edits in (3, n_words // 5, n_words // 5 + 1):
            line = generate_words(rng, n_words)
            edit_positions = [*range(4, n_words, 5), 0][:n_edits]
            variant = [
                f"x{pos}" if pos in edit_positions else word
                for pos, word in enumerate(line)
            ]
            expected.append((len(rows), int(5 * n_edits <= n_words)))
            rows.append((len(rows), f"{' '.join(line)}\n{' '.join(variant)}"))
    assert_rows(
        deduplicate_lines(frame(TEXT_SCHEMA, rows)).select("doc_id", "n_removed"),
        expected,
    )


@pytest.mark.parametrize("percent", [50, 75, 80])
def test_insertions_and_deletions_with_small_vocabulary_match_brute_force(
    frame, percent
):
    rng, lines = random.Random(percent), []
    vocabulary = generate_words(rng, 12)
    for _ in range(80):
        line = rng.choices(vocabulary, k=rng.randint(1, 30))
        lines.append(" ".join(line))
        for _ in range(len(line) * (100 - percent) // 100 + rng.randrange(3)):
            pos = rng.randint(0, len(line))
            line[pos : pos + rng.randrange(2)] = rng.choices(
                vocabulary, k=rng.randrange(2)
            )
        lines.append(" ".join(line))
    rows = list(enumerate(lines))
    assert_rows(
        deduplicate_lines(frame(TEXT_SCHEMA, rows), percent / 100),
        brute_force_line_dedup(rows, percent),
    )


def test_keeps_one_line_per_connected_component(frame, rows, at_any_size):
    expected = list(brute_force_line_dedup(rows))
    assert_rows(
        deduplicate_lines(with_conflicting_columns(frame(TEXT_SCHEMA, rows))), expected
    )
    tokenized_lines = [
        _tokenize(line)
        for _, text in rows
        for line in (text or "").split("\n")
        if _tokenize(line)
    ]
    assert (
        sum(n_removed for _, _, n_removed, _ in expected)
        >= len(tokenized_lines) - len(set(tokenized_lines)) + 40
    )


def test_detects_duplicates_with_one_word_replaced(frame):
    rng = random.Random(1)
    min_removed = {10: 200, 20: 200, 40: 200, 100: 200}
    originals = {
        n_words: [generate_text(rng, n_words) for _ in range(200)]
        for n_words in min_removed
    }
    rows = [
        (
            n,
            "\n".join(
                [*lines, *(replace_random_words(rng, line, 1) for line in lines)]
            ),
        )
        for n, lines in originals.items()
    ]
    results = {
        row.doc_id: row for row in deduplicate_lines(frame(TEXT_SCHEMA, rows)).collect()
    }
    for n_words, lines in originals.items():
        assert results[n_words].text.split("\n")[:200] == lines
        assert results[n_words].n_removed >= min_removed[n_words]


def test_detects_short_duplicates_with_one_edit_at_any_position(frame):
    rng, texts = random.Random(3), []
    for n_words in range(4, 10):
        for pos in range(n_words):
            for replacement in ([], ["2024"]):
                line = generate_words(rng, n_words)
                texts.append(
                    (
                        n_words,
                        f"{' '.join(line)}\n{' '.join(line[:pos] + replacement + line[pos + 1 :])}",
                    )
                )
    actual = deduplicate_lines(
        frame(TEXT_SCHEMA, enumerate(text for _, text in texts))
    ).select("doc_id", "n_removed")
    assert_rows(
        actual,
        [(doc_id, int(n_words >= 5)) for doc_id, (n_words, _) in enumerate(texts)],
    )


def test_shared_passage_does_not_generate_all_candidate_pairs(frame, monkeypatch):
    rng, candidate_counts = random.Random(4), []
    passage = generate_text(rng, 30)
    lines = [
        " ".join([passage, *(f"w{i}x{pos}" for pos in range(15))]) for i in range(120)
    ]
    # These near-duplicates keep none of their originals' unique n-grams, so they collide only in the passage's buckets.
    for line in lines[:10]:
        lines.append(
            " ".join(
                f"{word}y" if pos >= 30 and pos % 2 == 0 else word
                for pos, word in enumerate(line.split())
            )
        )

    def verified_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return _verified(candidates, *args)

    monkeypatch.setattr("barloom.llm.lines._verified", verified_spy)
    rows = list(enumerate(lines))
    expected = list(brute_force_line_dedup(rows))
    assert_rows(deduplicate_lines(frame(TEXT_SCHEMA, rows)), expected)
    assert sum(n_removed for _, _, n_removed, _ in expected) == 10
    assert sum(candidate_counts) < 10 * len(lines)


def test_prunes_candidates_between_clusters_with_insufficient_overlap(
    frame, monkeypatch
):
    passage = [f"p{pos}" for pos in range(40)]
    candidate_counts = []
    lines = [[*passage, f"a{i}"] for i in range(70)]
    lines += [[*passage[:36], f"b{i}", *["more"] * 13] for i in range(60)]

    def verified_spy(candidates, *args):
        candidate_counts.append(candidates.count())
        return _verified(candidates, *args)

    monkeypatch.setattr("barloom.llm.lines._verified", verified_spy)
    rows = list(enumerate(map(" ".join, lines)))
    assert_rows(drop_repeated_lines(frame(TEXT_SCHEMA, rows)), [rows[0], rows[70]])
    assert sum(candidate_counts) < 10 * len(lines)


@pytest.mark.parametrize("percent", [50, 75, 80])
def test_finds_pairs_at_threshold_when_pivot_matches_neither_line(frame, percent):
    lines, step = [], 100 // (100 - percent)
    for n_words in range(12, 61, 3):
        longer = [f"w{n_words}x{pos}" for pos in range(n_words)]
        shorter = [word for pos, word in enumerate(longer, 1) if pos % step]
        # The pivot is the most frequent line and contains both others, but has too many extra words to match either.
        pivot = [*longer, *shorter, *[f"more{n_words}"] * 5 * n_words, *shorter[-3:]]
        lines += longer, shorter, pivot, pivot
    rows = list(enumerate(map(" ".join, lines)))
    expected = list(brute_force_line_dedup(rows, percent))
    assert_rows(deduplicate_lines(frame(TEXT_SCHEMA, rows), percent / 100), expected)
    assert [n_removed for _, _, n_removed, _ in expected] == [0, 1] * (len(rows) // 2)


def test_keeps_hot_ngrams_without_extra_scan_or_join(frame):
    rows = [(doc_id, f"a b c d w{doc_id}") for doc_id in range(25_000)]
    shared_ngrams = _find_shared_ngrams(_distinct_lines(frame(TEXT_SCHEMA, rows)), 4)
    hot_buckets = shared_ngrams.groupBy("bucket").count().filter("count > 100")
    assert_rows(
        hot_buckets.selectExpr("shiftright(bucket, 48) AS uses", "count"),
        [(2**15 - 1, 25_000)] * 3,
    )
    assert not regex.search("Join|Generate", get_physical_plan(shared_ngrams))


def _count_shuffled_rows(plan):
    """Return the total number of shuffle records written by a physical plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _count_shuffled_rows(plan.plan())
    n_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return n_written + sum(
        _count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


def test_ngram_counting_does_not_shuffle_one_row_per_ngram(frame, monkeypatch):
    texts = [
        " ".join([*(f"w{i}x{pos}" for pos in range(198)), f"end {i // 2}"])
        for i in range(100)
    ]
    lines = _distinct_lines(frame(TEXT_SCHEMA, enumerate(texts)))
    shuffled_row_counts = []

    def stored_spy(df, **kwargs):
        df.collect()
        shuffled_row_counts.append(
            _count_shuffled_rows(df._jdf.queryExecution().executedPlan())
        )
        return stored(df, **kwargs)

    monkeypatch.setattr("barloom.llm.lines.stored", stored_spy)
    assert_rows(
        _find_shared_ngrams(lines, 4).selectExpr("shiftright(bucket, 48) AS uses"),
        [(2,)] * 100,
    )
    assert 0 < sum(shuffled_row_counts) <= len(texts)


def test_ngram_counts_are_exact_across_shards_and_passes(frame, monkeypatch):
    rng = random.Random(5)
    lines = sorted(
        {tuple(rng.choices("abcdef", k=rng.randint(1, 30))) for _ in range(200)}
    )
    ngram_counts = Counter(
        ("", "", *line, "", "")[pos : pos + 4]
        for line in lines
        for pos in range(len(line) + 1)
    )
    monkeypatch.setattr("barloom.llm.lines.WORDS_PER_PASS", 100)
    monkeypatch.setattr("barloom.llm.lines.GRAMS_PER_SHARD", 5)
    shared_ngrams = _find_shared_ngrams(
        _distinct_lines(frame(TEXT_SCHEMA, enumerate(map(" ".join, lines)))), 4
    )
    bucket_counts = (
        shared_ngrams.groupBy("bucket")
        .count()
        .selectExpr("shiftright(bucket, 48) AS uses", "count")
    )
    assert_rows(bucket_counts, [(n, n) for n in ngram_counts.values() if n > 1])


def test_splits_words_on_anything_except_letters_marks_and_digits(frame):
    chars = [
        *map(chr, range(11, 256)),
        *"\x00\t\u0301\u0663\u2003\u2028\u4e2d\u3002\U0001f600\U00010400",
    ]
    rows = [
        (doc_id, f"a{doc_id} b\n A{doc_id}{char}{char}B ")
        for doc_id, char in enumerate(chars)
    ]
    assert_rows(
        deduplicate_lines(frame(TEXT_SCHEMA, rows)), brute_force_line_dedup(rows)
    )


def test_search_limits_broadcast_size_and_matches_across_passes(
    spark, frame, rows, monkeypatch
):
    oversized_bytes = MAX_BROADCAST_BYTES + 1
    would_broadcast = []

    def verified_spy(*args):
        would_broadcast.append(fits_broadcast(spark, oversized_bytes))
        return _verified(*args)

    monkeypatch.setattr("barloom.llm.lines._verified", verified_spy)
    monkeypatch.setattr("barloom.llm.lines.WORDS_PER_PASS", 100)
    assert_rows(
        deduplicate_lines(frame(TEXT_SCHEMA, rows)), brute_force_line_dedup(rows)
    )
    assert set(would_broadcast) == {False} and fits_broadcast(spark, oversized_bytes)


def test_drops_only_documents_with_all_words_removed(frame):
    rows = [
        (1, "a\nb"),
        (2, "B\n--\na"),
        (3, "c\na"),
        (3, "c\na"),
        (None, "a"),
        (4, None),
        (5, "--"),
    ]
    docs = with_conflicting_columns(frame(TEXT_SCHEMA, rows))
    deduplicated = drop_repeated_lines(docs)
    assert deduplicated.columns == docs.columns
    assert_rows(
        deduplicated.select("doc_id", "text"),
        [(1, "a\nb"), (3, "c"), (None, "a"), (4, None), (5, "--")],
    )
