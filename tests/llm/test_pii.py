# All names, addresses and numbers in this file are synthetic test data.
import math
import random
import re

from mostrador.llm import pii
from mostrador.llm.pii import sanitise
from tests.helpers import get_executed_plan, collect_records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_spans(text):
    rules = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value, digits: 13 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


def sanitise_texts(spark, texts, **options):
    return sorted(
        collect_records(sanitise(documents(spark, enumerate(texts)), **options)),
        key=lambda row: row["doc_id"],
    )


def test_detected_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"@.+- ()a_0🙂é\n",
        "a@b.c",
        "1.2.",
        "255",
        "256",
        "0007",
        "4111 1111 1111 1111",
        "+34 600",
        "123456",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "99999999999.1.1.1",
        "0" * 13,
        "0" * 20,
    ]
    texts += [
        "".join(rng.choices(fragments, k=rng.randint(1, 14))) for _ in range(3000)
    ]
    for text, row in zip(texts, sanitise_texts(spark, texts), strict=True):
        actual = [
            (span["kind"], span["start"], span["end"])
            for span in row["spans"]
            if span["kind"] != "term"
        ]
        assert sorted(actual) == sorted(reference_spans(text)), text
        assert row["spans"] or row["text"] == text


def test_disclosing_terms_are_generalised_or_redacted(spark):
    texts = [
        "the Quillfeather marzipan shop: ana@example.com",
        f"ANA@example.com at the quillfeather marzipan shop, once. {generate_text(1, 200)} Quillfeather faraway",
        f"ana@example.com {generate_text(2, 200)} faraway",
        *["copied uniqueword bob@example.com"] * 3,
        *(f"the market shop {generate_text(seed, 300)}" for seed in range(60)),
    ]
    actual = [
        row["text"] for row in sanitise_texts(spark, texts, threshold=0.8, min_texts=2)
    ]
    assert actual[0] == "the [REDACTED] mar* shop: [EMAIL]"
    assert (
        actual[1]
        == f"[EMAIL] at the [REDACTED] mar* shop, once. {generate_text(1, 200)} [REDACTED] [REDACTED]"
    )
    assert actual[2] == f"[EMAIL] {generate_text(2, 200)} [REDACTED]"
    assert actual[3] == "copied uniqueword [EMAIL]"
    assert actual[6:] == texts[6:]


def test_redacts_term_that_only_cooccurs_with_one_entity_mention(spark):
    texts = [
        "Write to Zebedee at z@example.com soon",
        "Write to me at home soon",
        "Write soon, to look at",
    ]
    assert (
        sanitise_texts(spark, texts)[0]["text"] == "Write to [REDACTED] at [EMAIL] soon"
    )


def test_threshold_is_fraction_of_entity_information_content(spark):
    # The name occurs in 2 of 16 texts (3 bits) and in 2 of the 4 containing "oboe", so "oboe" discloses 2 of the 3 bits.
    texts = ["Ana Ruiz oboe", "oboe ana ruiz", "oboe", "oboe", *["Ana Ruizes"] * 12]
    assert (
        sanitise_texts(spark, texts, names=["Ana Ruiz"], threshold=0.66)[0]["text"]
        == "[NAME] [REDACTED]"
    )
    assert (
        sanitise_texts(spark, texts, names=["Ana Ruiz"], threshold=0.67)[0]["text"]
        == "[NAME] oboe"
    )


def test_document_level_disclosure_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(pii, "_BROADCAST_TERMS", 20)
    rng, texts = random.Random(1), []
    for _ in range(150):
        words = [f"w{int(rng.expovariate(0.02))}" for _ in range(6)]
        emails = [
            f"p{int(rng.expovariate(0.1))}@example.com"
            for _ in range(rng.randint(0, 3))
        ]
        texts += [
            " ".join([*words, "filler " * 50, *emails, "all@example.com"])
        ] * rng.randint(1, 2)

    def build_inverted_index(pattern):
        matches_by_doc = [set(re.findall(pattern, text)) for text in texts]
        return {
            value: {
                doc_id
                for doc_id, matches in enumerate(matches_by_doc)
                if value in matches
            }
            for value in set().union(*matches_by_doc)
        }

    expected = {
        (doc_id, term)
        for entity_docs in build_inverted_index(r"p\d+@").values()
        for term, term_docs in build_inverted_index(r"\w+").items()
        for doc_id in entity_docs & term_docs
        if 1
        + math.log(len(entity_docs & term_docs) / len(term_docs))
        / math.log(len(texts) / len(entity_docs))
        >= 0.7
        and term[0] == "w"
    }
    actual = {
        (row["doc_id"], texts[row["doc_id"]][span["start"] : span["end"]])
        for row in sanitise_texts(spark, texts, threshold=0.7)
        for span in row["spans"]
        if span["kind"] == "term"
    }
    assert actual == expected != set()


def test_address_lists_and_entities_within_terms_keep_their_placeholders(spark):
    texts = [
        "Zebedee" + "".join(f" p{i}@example.com" for i in range(3000)),
        "visa4111111111111111",
        "other",
    ]
    expected = ["[REDACTED]" + " [EMAIL]" * 3000, "[REDACTED][CARD]", "other"]
    assert [row["text"] for row in sanitise_texts(spark, texts)] == expected


def test_materialised_rows_scale_linearly_with_overlapping_address_list_length(
    spark, monkeypatch
):
    materialised_dfs, original_stored = [], pii.stored
    monkeypatch.setattr(
        pii,
        "stored",
        lambda df: materialised_dfs.append(original_stored(df)) or materialised_dfs[-1],
    )

    def count_materialised_rows(n_addresses):
        rng = random.Random(n_addresses)
        entries = [f"Name{i} <p{i}@example.com> ticket" for i in range(n_addresses)]
        address_lists = [
            [f"{entry}{rng.getrandbits(36)}" for entry in entries if rng.random() < 0.5]
            for _ in range(16)
        ]
        materialised_dfs.clear()
        actual = sanitise_texts(
            spark, [*map(" ".join, address_lists), *["example com"] * 200]
        )
        assert set(" ".join(row["text"] for row in actual[:16]).split()) == {
            "[REDACTED]",
            "<[EMAIL]>",
        }
        return sum(df.count() for df in materialised_dfs)

    assert count_materialised_rows(1000) < 2.1 * count_materialised_rows(500) < 100_000


def test_handles_overlapping_spans_and_very_long_texts(spark):
    texts = [
        "é +4222222222222 🙂 10.0.0.1@example.com!",
        "a" * 500_000 + " x@y.z",
        "1" * 500_000,
    ]
    texts += ["é a@b.c" * 20_000, "x@y" + ".z" * 100_000]
    expected = [
        "é [PHONE] 🙂 [EMAIL]!",
        "a" * 500_000 + " [EMAIL]",
        texts[2],
        "é [EMAIL]" * 20_000,
        "[EMAIL]",
    ]
    assert [
        row["text"] for row in sanitise_texts(spark, texts, min_texts=2)
    ] == expected


def test_preserves_edge_case_rows_and_columns_without_python_udfs(spark):
    rows = [(None, "a@b.c"), (1, "a@b.c"), (1, "a@b.c"), (2, None)]
    docs = with_conflicting_columns(documents(spark, rows), "key", "row", "spans")
    result_df = sanitise(docs)
    assert result_df.columns == docs.columns
    actual = result_df.orderBy("doc_id").select("doc_id", "text", "key").collect()
    assert actual == [
        (None, "[EMAIL]", "mine"),
        (1, "[EMAIL]", "mine"),
        (1, "[EMAIL]", "mine"),
        (2, None, "mine"),
    ]
    assert not re.search("Python|Arrow|Pandas|Cartesian", get_executed_plan(result_df))
    assert sanitise_texts(spark, []) == []
