import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tastemill.llm import divergence
from tastemill.operators import tiles
from tests.brute_force import rank_by_score
from tests.llm.samples import EDGE_CASE_TEXTS, random_text
from tests.support import assert_rows

DOCUMENT_SCHEMA = "lang string, source string, text string"


def share(count, total, vocab_size):
    return 1 + 10**9 * (count + 2) // (total + 2 * vocab_size)


def difference(p, q):
    return (p - q) ** 2 // (p + q)


def reference_audit(rows, min_documents, top_terms):
    counts = defaultdict(lambda: defaultdict(Counter))
    doc_freq = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
        counts[lang][source.encode()].update(terms)
        doc_freq[lang].update(set(terms))
    for lang, sources in counts.items():
        vocab = [
            term for term, count in doc_freq[lang].items() if count >= min_documents
        ]
        shares = {}
        for source, term_counts in {
            **sources,
            None: sum(sources.values(), Counter()),
        }.items():
            total = sum(term_counts[term] for term in vocab)
            shares[source] = {
                term: share(term_counts[term], total, len(vocab)) for term in vocab
            }
        for source, term_counts in sources.items():
            p, q = shares[source], shares[None]
            pairs = {
                other: sum(difference(p[term], shares[other][term]) for term in vocab)
                for other in sources.keys() - {source}
            }
            terms = {
                t: difference(p[t], q[t])
                for t in vocab
                if term_counts[t] and p[t] > q[t]
            }
            for section, entries in {
                "pair": rank_by_score(pairs),
                "term": rank_by_score(terms, top_terms),
            }.items():
                for rank, item, value in entries:
                    yield lang, source.decode(), section, item.decode(), value, rank


@pytest.mark.parametrize("in_pieces", [False, True])
def test_audit_matches_reference_implementation(table, monkeypatch, request, in_pieces):
    if in_pieces:
        request.getfixturevalue("many_partitions")
        monkeypatch.setattr(divergence, "SLAB_TERMS", 128)
        monkeypatch.setattr(divergence, "TALLY_BYTES", 20_000)
        monkeypatch.setattr(divergence, "_STRIPE_WORDS", 30)
        monkeypatch.setattr(divergence, "_CELLS_AT_ONCE", 200)
        monkeypatch.setattr(tiles, "BLOCK_ENTRIES", 3 * divergence._GROUP_ENTRIES)
    rng = random.Random(21)
    sources = ["hot"] * 4 + ["b", "é", "\U0001f600", "￮", "", None]
    rows = [
        (
            lang,
            rng.choice(sources),
            random_text(rng, rng.randint(1, 90), lang or "aa").title(),
        )
        for lang in rng.choices(["aa", "bb", "cc", "", None], k=600)
    ]
    rows += [("aa", "odd", text) for text in EDGE_CASE_TEXTS * 3] + [
        ("aa", "silent", None)
    ]
    rows += [("bb", source, "ver ung, ver_ung2ver") for source in ("twin 1", "twin 2")]
    rows += [
        ("no terms", "x", "once"),
        ("no terms", "y", None),
        *[("lone", "x", "a b")] * 3,
    ]
    extra_cols = ["term", "count", "value", "rank", "bucket", "a.b"]
    docs_df = table(DOCUMENT_SCHEMA, rows).withColumns(
        dict.fromkeys(extra_cols, lit("foreign"))
    )
    expected = list(reference_audit(rows, 3, 4))
    assert ("no terms", "x", "pair", "y", 0, 1) in expected
    assert_rows(
        divergence.audit_sources(docs_df, min_documents=3, top_terms=4), expected
    )


def test_divergence_is_exact_for_very_large_counts(table):
    counts = {"x": [7 * 10**13 + 1, 10**13], "y": [3, 5 * 10**13]}
    lang_counts = [sum(source_counts) for source_counts in zip(*counts.values())]
    cells_df = table(
        "lang string, source string, term string, term_id bigint, count bigint, lang_count bigint",
        [
            ("l", s, "ab"[n], n, term_counts[n], lang_counts[n])
            for s, term_counts in counts.items()
            for n in (0, 1)
        ],
    )
    groups_df = table(
        "source string, group_id bigint, total bigint",
        [
            (source, group_id, sum(term_counts))
            for group_id, (source, term_counts) in enumerate(counts.items())
        ],
    )
    lang_stats = {
        "lang": "l",
        "lang_id": 1 << 31,
        "terms": 2,
        "lang_total": sum(lang_counts),
    }
    groups_df = groups_df.withColumns(
        {name: lit(value) for name, value in lang_stats.items()}
    )
    x, y = (
        [share(count, sum(term_counts), 2) for count in term_counts]
        for term_counts in counts.values()
    )
    expected_divergence = sum(map(difference, x, y))
    result_df = divergence.SourceProfiles(
        cells_df, groups_df, smoothing=2
    ).divergences()
    assert_rows(
        result_df,
        [("l", "x", "y", expected_divergence), ("l", "y", "x", expected_divergence)],
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None)]], ids=["no rows", "only nulls"]
)
def test_empty_or_all_null_input_returns_no_rows(table, rows):
    assert_rows(divergence.audit_sources(table(DOCUMENT_SCHEMA, rows)), [])
