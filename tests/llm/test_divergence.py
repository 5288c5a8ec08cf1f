import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from mostrador.llm import jobs
from mostrador.llm.divergence import audit
from mostrador.llm.divergence.audit import audit_sources, compute_pair_corrections
from mostrador.llm.divergence.indexing import PostingsBlock, merge_pages
from mostrador.plans.statements import get_equivalent_sql
from tests.helpers import assert_same_rows, query, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    generate_text,
    with_conflicting_columns,
)


def make_corpus_df(spark, rows):
    return spark.createDataFrame(rows, "lang string, source string, text string")


def reference_audit(rows, top_terms=200):
    term_freqs = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", ascii_lower(text))
        term_freqs[lang or ""][source or ""].update(terms)
        doc_freqs[lang or ""].update(set(terms))

    def compute_smoothed_distribution(counts, vocabulary):
        total = sum(counts[term] + 1 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 1) // total for term in vocabulary}

    for lang, by_source in term_freqs.items():
        vocabulary = [term for term, count in doc_freqs[lang].items() if count >= 3]
        overall = compute_smoothed_distribution(
            sum(by_source.values(), Counter()), vocabulary
        )
        distributions = {
            source: compute_smoothed_distribution(counts, vocabulary)
            for source, counts in by_source.items()
        }
        for source, p in distributions.items():
            pairs = {
                other: sum((p[term] - q[term]) ** 2 // q[term] for term in vocabulary)
                for other, q in distributions.items()
            }
            del pairs[source]
            overrepresented = [
                term
                for term in vocabulary
                if by_source[source][term] and p[term] > overall[term]
            ]
            terms = {
                term: (p[term] - overall[term]) ** 2 // overall[term]
                for term in overrepresented
            }
            for part, values, limit in (
                ("pair", pairs, None),
                ("term", terms, top_terms),
            ):
                for rank, item in enumerate(
                    sorted(values, key=lambda item: (-values[item], item.encode()))[
                        :limit
                    ],
                    1,
                ):
                    yield dict(
                        lang=lang,
                        source=source,
                        part=part,
                        item=item,
                        value=values[item],
                        rank=rank,
                    )


def make_edge_case_corpus():
    rng = random.Random(0)
    sources = ["hot"] * 6 + [None, "", "é", "🙂", "￮", *(f"s{i}" for i in range(7))]
    rows = [
        (
            rng.choice(["en", "en", "de", None]),
            rng.choice(sources),
            generate_text(seed, 60),
        )
        for seed in range(200)
    ]
    rows += [
        ("odd", source, text)
        for source in ("a", "b", "b")
        for text in [*EDGE_CASE_TEXTS, "A@b[C`d{E_f9g 🙂 ￮"]
    ]
    rows += [
        ("en", "long", generate_text(0, 30_000)),
        ("en", "blank", None),
        ("rare", "a", "once"),
        ("rare", "b", "once"),
    ]
    return rows + [("alone", "only", "same words")] * 3


@pytest.mark.parametrize(
    "limits", [{}, dict(block_bytes=4096, postings_per_task=700, sources_per_band=4)]
)
def test_audit_matches_dense_reference_regardless_of_memory_limits(spark, limits):
    rows = make_edge_case_corpus()
    docs_df = with_conflicting_columns(
        make_corpus_df(spark, rows), "term", "uses", "p", "rank", "shard"
    )
    assert_same_rows(
        collect_records(audit_sources(docs_df, top_terms=15, **limits)),
        reference_audit(rows, top_terms=15),
    )


def test_empty_input_returns_no_rows(spark):
    assert audit_sources(make_corpus_df(spark, [])).collect() == []


def test_report_on_full_corpus_matches_equivalent_sql(spark, sample_dir):
    report_df = jobs.source_divergence(spark, sample_dir)
    assert report_df.dtypes[-2:] == [("value", "bigint"), ("rank", "int")]
    assert_same_rows(
        collect_records(report_df),
        query(sample_dir, get_equivalent_sql(jobs.source_divergence)),
    )


def test_block_spills_one_sorted_run_per_shard_and_language():
    block = PostingsBlock()
    texts = [generate_text(seed, 3000) for seed in range(4)]
    block.add(
        pa.record_batch({"lang": list("aabb"), "source": list("xyxy"), "text": texts})
    )
    runs = defaultdict(list)
    for page in (pages := block.spill(shards=2).to_pylist()):
        runs[page["shard"], page["lang"]] += page["terms"]
    assert len(pages) > len(runs) == 4 and all(
        terms == sorted(set(terms)) for terms in runs.values()
    )
    assert sum(sum(page["uses"]) for page in pages) == 4 * 3000


def test_merge_opens_pages_lazily():
    opened_pages = []

    def generate_pages():
        for terms in ("acd", "bd", "ef", "g"):
            opened_pages.append(terms)
            yield ((term, 1, []) for term in terms)

    merged = [(entry[0], len(opened_pages)) for entry in merge_pages(generate_pages())]
    assert merged == [
        ("a", 2),
        ("b", 3),
        ("c", 3),
        ("d", 3),
        ("d", 3),
        ("e", 4),
        ("f", 4),
        ("g", 4),
    ]


def test_pair_corrections_are_exact_for_extreme_probabilities_and_across_chunks(
    monkeypatch,
):
    monkeypatch.setattr(audit, "_CELLS_AT_ONCE", 2)
    scaled_probs = [[10**9, 1], [1, 10**9 - 7], [2, 3], [1, 5], [4, 1]]
    terms, sources = np.nonzero(np.array(scaled_probs) > 1)
    expected = [
        [sum((row[a] - row[b]) ** 2 // row[b] for row in scaled_probs) for b in (0, 1)]
        for a in (0, 1)
    ]
    assert (
        compute_pair_corrections(
            np.array([1, 1]), terms, sources, np.array(scaled_probs)[terms, sources]
        ).tolist()
        == expected
    )
