import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastemill.llm import frames, line_dedup, substring_dedup, words
from tastemill.llm.line_dedup import common_blocks, find_patience_matches
from tests.llm.samples import EDGE_CASE_TEXTS, random_words, random_text, split_words
from tests.support import assert_rows

LINES = st.lists(st.integers(0, 8), max_size=25)


@settings(deadline=None)
@given(LINES, LINES)
def test_aligned_lines_are_equal_and_in_order(left, right):
    matches = find_patience_matches(left, right)
    assert all(left[a] == right[b] for a, b in matches)
    assert all(list(indices) == sorted(set(indices)) for indices in zip(*matches))
    assert len(find_patience_matches(left, left)) == len(left)


@settings(deadline=None, max_examples=500)
@given(st.lists(st.integers(0, 20), max_size=40), LINES)
def test_pruning_a_sequence_preserves_alignment(long_seq, short_seq):
    positions = line_dedup.SequencePruner(long_seq).places_for(short_seq)
    pruned = [long_seq[i] for i in positions]
    as_left = [(positions[a], b) for a, b in find_patience_matches(pruned, short_seq)]
    as_right = [(a, positions[b]) for a, b in find_patience_matches(short_seq, pruned)]
    assert (as_left, as_right) == (
        find_patience_matches(long_seq, short_seq),
        find_patience_matches(short_seq, long_seq),
    )
    assert common_blocks(find_patience_matches(short_seq, pruned)) == common_blocks(
        as_right
    )


def test_patience_diff_anchors_on_unique_lines_then_matches_repeated_neighbors():
    matches = find_patience_matches("xM.A.By", "z.A.BMw")
    assert matches == [(2, 1), (3, 2), (4, 3), (5, 4)]
    assert common_blocks([(0, 0), *matches, (6, 6)]) == [[0], [2, 3, 4, 5], [6]]


def test_removes_common_blocks_from_later_document(documents):
    rng = random.Random(13)
    a, b, c, d, e, f = (random_text(rng, 12) for _ in range(6))
    before_and_after = [
        ([a, b, c, "Yes.", a], [a, b, c, "Yes.", a]),
        ([d, f"  {b}\r", "", c, e], [d, "", e]),
        ([b, f, "Yes.", e], [f, "Yes."]),
        ([a, b, c, "Yes.", a], []),
        (["Yes."], []),
    ]
    before, after = (
        ["\n".join(lines) for lines in docs] for docs in zip(*before_and_after)
    )
    deduped_df = line_dedup.remove_common_blocks(documents(before + [None, "", "\n"]))
    assert_rows(deduped_df.drop("removed_lines"), enumerate(after + [None, "", "\n"]))
    assert deduped_df.where("doc_id = 1").first().removed_lines == [1, 3]


def test_keeps_only_first_occurrence_of_frequent_lines_and_passages(
    documents, many_partitions
):
    rng = random.Random(14)
    boilerplate = random_text(rng, 10)
    passage = f"{random_text(rng, 30)}\n{random_text(rng, 30)}"
    base_texts = [f"{boilerplate}\n{random_text(rng, 10)}" for _ in range(300)]
    texts = base_texts[:150] + [
        f"{text}\n{passage}".removeprefix(boilerplate) for text in base_texts[150:]
    ]
    deduped_df = line_dedup.remove_common_blocks(documents(texts), rare_up_to=20).drop(
        "removed_lines"
    )
    without_boilerplate = [
        text.removeprefix(f"{boilerplate}\n") for text in base_texts[1:150]
    ]
    without_passage = [text.removeprefix(boilerplate) for text in base_texts[151:]]
    assert_rows(
        deduped_df,
        enumerate([texts[0], *without_boilerplate, texts[150], *without_passage]),
    )


def test_removes_minimum_length_block_regardless_of_frequency(documents):
    blocks = ["r" * 30] * 100 + ["f" * 30] * 101 + ["s" * 29] * 101
    deduped_df = line_dedup.remove_common_blocks(
        documents([f"{n}\n{b}" for n, b in enumerate(blocks)])
    )
    modified_df = deduped_df.where("size(removed_lines) > 0").drop("removed_lines")
    assert_rows(modified_df, [(n, str(n)) for n in range(1, 201) if n != 100])


def test_aligns_very_long_document_in_full(documents):
    lines = [f"line number {n} of a very long made-up text" for n in range(50_000)]
    docs_df = documents(
        ["\n".join(lines), "\n".join(["new", *lines[::-1][:1], *lines[:-1], "end"])]
    )
    deduped_df = line_dedup.remove_common_blocks(docs_df).where("doc_id = 1")
    assert deduped_df.first().text == f"new\n{lines[-1]}\nend"


def test_aligns_documents_sharing_lines_with_thousands_of_others(documents):
    lines = [f"line number {n} of a very long made-up text" for n in range(20_000)]
    first_doc_lines = lines[:10_000]
    last_doc_lines = lines[10_000:]
    texts = [
        "\n".join(first_doc_lines),
        *lines,
        "\n".join(["new", *last_doc_lines[::-1]]),
    ]
    deduped_df = line_dedup.remove_common_blocks(documents(texts)).drop("removed_lines")
    assert_rows(
        deduped_df,
        enumerate([texts[0], *[""] * len(first_doc_lines), *last_doc_lines, "new"]),
    )


def reference_patience_matches(left, right):
    """Match two lists of (index, line) pairs recursively, without using patience sorting."""
    if not left or not right:
        return []
    if left[0][1] == right[0][1]:
        return [
            (left[0][0], right[0][0]),
            *reference_patience_matches(left[1:], right[1:]),
        ]
    if left[-1][1] == right[-1][1]:
        return [
            *reference_patience_matches(left[:-1], right[:-1]),
            (left[-1][0], right[-1][0]),
        ]
    left_lines, right_lines = ([line for _, line in side] for side in (left, right))
    chains = [[]]
    for a, line in enumerate(left_lines):
        if left_lines.count(line) == right_lines.count(line) == 1:
            b = right_lines.index(line)
            extendable = [chain for chain in chains if not chain or chain[-1][1] < b]
            chains.append([*max(reversed(extendable), key=len), (a, b)])
    anchors = max(reversed(chains), key=len)
    matches = []
    left_start = 0
    right_start = 0
    for a, b in anchors:
        matches += reference_patience_matches(left[left_start:a], right[right_start:b])
        matches.append((left[a][0], right[b][0]))
        left_start, right_start = a + 1, b + 1
    return matches and matches + reference_patience_matches(
        left[left_start:], right[right_start:]
    )


def reference_matching_blocks(left, right):
    matches = reference_patience_matches(list(enumerate(left)), list(enumerate(right)))
    blocks = []
    for a, b in matches:
        if (a - 1, b - 1) not in matches:
            blocks.append([])
        blocks[-1].append(a)
    return blocks


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(0, 20), max_size=25), st.lists(st.integers(0, 20), max_size=25)
)
def test_common_blocks_match_reference_patience_diff(left, right):
    assert common_blocks(
        find_patience_matches(left, right)
    ) == reference_matching_blocks(left, right)


def reference_removed_lines(docs):
    for doc_index, lines in enumerate(docs):
        alignments = (
            reference_matching_blocks(lines, earlier_lines)
            for earlier_lines in docs[:doc_index]
        )
        removable_blocks = (
            block
            for blocks in alignments
            for block in blocks
            if len(block) == len(lines) or sum(len(lines[i]) for i in block) >= 30
        )
        yield sorted({i for block in removable_blocks for i in block})


def test_removes_block_whose_lines_first_appeared_in_separate_documents(documents):
    a, b, c = "a" * 20, "b" * 20, "c" * 40
    texts = [
        a,
        b,
        c,
        "Yes.",
        f"{a}\n{b}\n1\n{c}\nYes.",
        f"2\n{a}\n{b}\n3",
        f"4\n{c}\nYes.\n5",
    ]
    deduped_df = line_dedup.remove_common_blocks(documents(texts)).drop("removed_lines")
    assert_rows(
        deduped_df, enumerate([*texts[:4], f"{a}\n{b}\n1\nYes.", "2\n3", "4\n5"])
    )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([1, 4, 14, 16, 29, 30, 45]), max_size=6), max_size=8
    )
)
def test_repeated_candidate_runs_cover_every_removable_line(docs):
    line_sizes = np.array([size for doc in docs for size in doc], np.int32)
    line_counts = np.array([len(doc) for doc in docs], np.int64)
    runs = sorted(zip(*line_dedup._find_candidate_runs(line_counts, line_sizes, 30)))
    first_rows = {}
    candidate_lines = set()
    for row, start, span, num_candidates in runs:
        if first_rows.setdefault(tuple(line_sizes[start : start + span]), row) < row:
            candidate_lines.update(range(start, start + num_candidates))
    removed_lines = reference_removed_lines(
        [["x" * size for size in doc] for doc in docs]
    )
    assert {
        offset + i
        for offset, indices in zip(line_counts.cumsum() - line_counts, removed_lines)
        for i in indices
    } <= candidate_lines
    assert [start for _, start, span, _ in runs if span == 1] == list(
        range(len(line_sizes))
    )


def test_removed_lines_match_brute_force_pairwise_alignment(
    table, monkeypatch, many_partitions
):
    monkeypatch.setattr(line_dedup, "TILE_LINES", 8)
    rng = random.Random(20)
    line_pool = [f"made-up line {n:03}" for n in range(400)]
    docs = []
    for _ in range(150):
        starts = rng.choices(range(len(line_pool)), k=rng.randint(1, 6))
        docs.append(
            [
                line
                for start in starts
                for line in line_pool[start : start + rng.randint(1, 4)]
            ]
        )
    # Repeat a few lines of varying length in random order, so that aligning with a single earlier
    # document is rarely enough to resolve them.
    repeated_lines = ["x" * size for size in (1, 4, 9, 14, 16, 29, 30, 45)]
    docs += [
        rng.choices([*repeated_lines, str(n)], k=rng.randint(1, 8)) for n in range(200)
    ]
    expected = [
        (f"page {n:03}", removed)
        for n, removed in enumerate(reference_removed_lines(docs))
    ]
    rows = [(doc_id, "\n".join(lines)) for (doc_id, _), lines in zip(expected, docs)]
    deduped_df = line_dedup.remove_common_blocks(
        table("doc_id string, text string", rows)
    ).drop("text")
    assert sorted(map(tuple, deduped_df.collect())) == expected


def reference_remaining_words(texts, window):
    seen = set()
    for text in texts:
        doc_words = split_words(text)
        ngrams = [
            tuple(doc_words[i : i + window]) for i in range(len(doc_words) - window + 1)
        ]
        removed = {
            i + n
            for i, ngram in enumerate(ngrams)
            if ngram in seen
            for n in range(window)
        }
        seen.update(ngrams)
        yield len(doc_words), len(removed), [
            word for i, word in enumerate(doc_words) if i not in removed
        ], removed


@pytest.mark.parametrize(
    "window, scouted_share", [(13, 1.0), (13, 0.0), (3, 1.0), (1, 0.5)]
)
def test_removed_words_match_brute_force_with_and_without_salting(
    documents, monkeypatch, window, scouted_share
):
    monkeypatch.setattr(substring_dedup, "SCOUTED_SHARE", scouted_share)
    monkeypatch.setattr(substring_dedup, "BUCKET_BYTES", 1000)
    monkeypatch.setattr(substring_dedup, "PARCEL_RUNS", 100)
    rng = random.Random(15)
    passage = random_words(rng, 40)
    texts = EDGE_CASE_TEXTS * 2
    for _ in range(300):
        excerpt = passage[rng.randrange(15) : rng.randrange(20, 41)] * rng.randrange(3)
        doc_words = (
            random_words(rng, rng.randrange(9))
            + excerpt
            + rng.choices("aA", k=rng.randrange(30))
        )
        texts.append(
            "".join(word + rng.choice([" ", "\n", " \t "]) for word in doc_words)
        )
    rng.shuffle(texts)
    deduped_df = substring_dedup.remove_repeated_substrings(
        documents(texts).repartition(5), window
    )
    actual = []
    for row in deduped_df.orderBy("doc_id").collect():
        removed = {i for span in row.removed_spans for i in range(*span)}
        actual.append((row.n_words, row.n_removed, split_words(row.text), removed))
    assert actual == list(reference_remaining_words(texts, window))


def test_salted_bucket_emits_one_unresolved_row_per_distinct_window():
    texts = pa.array(["tick tock " * 5000] * 3)
    minimizers = substring_dedup.find_minimizer_runs(words.split(texts), 13)[-1]
    hot_keys = pd.Index(np.unique(minimizers))
    salts = np.array([2, 1], np.uint64)
    partitioning = substring_dedup._Partitioning(13, 1, hot_keys, salts)
    packed_batches = partitioning.pack(
        [pa.record_batch({"doc_id": [7, 5, 9], "text": texts})]
    )
    rows = pa.Table.from_batches(partitioning.settle(packed_batches)).to_pylist()
    summary = [
        (row["doc_id"], len(row["spans"]), row["undecided"] is None) for row in rows
    ]
    assert summary == [(7, 1, True), (9, 1, True), (5, 4994, False), (5, 4994, False)]


def test_packing_by_task_reduces_size_and_preserves_buckets():
    rng = random.Random(26)
    texts = [random_text(rng, 400) for _ in range(40)]
    batch = pa.record_batch({"doc_id": range(-20, 20), "text": texts})
    partitioning = substring_dedup._Partitioning(
        13, 1_000_000, pd.Index([]), np.ones(1, np.uint64)
    )
    by_bucket, by_task = (
        list(partitioning.pack([batch], num_tasks)) for num_tasks in (None, 7)
    )

    def to_sorted_table(batches):
        return pa.Table.from_batches(batches).sort_by("bucket")

    assert to_sorted_table(partitioning.split_up(by_task, 7)) == to_sorted_table(
        by_bucket
    )
    assert to_sorted_table(by_task).num_rows == 7
    assert to_sorted_table(by_task).nbytes < 0.6 * to_sorted_table(by_bucket).nbytes


def test_merges_spans_within_but_not_across_documents():
    def make_batch(*spans_per_doc):
        spans = [
            [{"start": start, "end": end} for start, end in doc_spans]
            for doc_spans in spans_per_doc
        ]
        return pa.record_batch({"doc_id": range(len(spans)), "spans": spans})

    (merged,) = substring_dedup._merged(
        [make_batch([(9, 12), (0, 6), (1, 3), (6, 8)], [(0, 10)])]
    )
    assert merged.to_pylist() == make_batch([(0, 8), (9, 12)], [(0, 10)]).to_pylist()


def test_removes_same_words_when_spans_exceed_broadcast_threshold(
    documents, monkeypatch, many_partitions
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 0)
    deduped_df = substring_dedup.remove_repeated_substrings(
        documents(["a b c", "x a b c y", None]), 3
    )
    assert_rows(deduped_df.select("doc_id", "text"), enumerate(["a b c", "x y", None]))


def test_distinguishes_windows_with_hash_collisions(monkeypatch):
    monkeypatch.setattr(
        words, "gram_hashes", lambda hashes, size: np.zeros_like(hashes)
    )
    letters = random.Random(21).choices("abc", k=200)
    tokenized = words.split(pa.array([" ".join(letters)]))
    canonical_indices = substring_dedup.find_canonical_windows(
        tokenized, np.arange(198), 3
    )
    windows = [tuple(letters[i : i + 3]) for i in range(198)]
    assert [windows[i] for i in canonical_indices] == windows and len(
        set(canonical_indices)
    ) == len(set(windows))


def test_preserves_whitespace_in_remaining_text(documents):
    texts = ["a b c", " x\n\ny a\tb  c\nz ", "a b", None]
    deduped_df = substring_dedup.remove_repeated_substrings(documents(texts), 3)
    assert_rows(
        deduped_df.select("doc_id", "text"),
        enumerate(["a b c", " x\n\ny z ", "a b", None]),
    )


def test_minimizer_runs_cover_each_window_once_and_span_multiple_windows():
    tokenized = words.split(
        pa.array([random_text(random.Random(16), 5000), "too short"])
    )
    _, starts, window_counts, _ = substring_dedup.find_minimizer_runs(tokenized, 13)
    assert [*starts, 5000 - 12] == [0, *(starts + window_counts)]
    assert window_counts.mean() > 5
