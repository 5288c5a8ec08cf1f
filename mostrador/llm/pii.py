"""Redact PII and the correlated terms that could re-identify it, using only Spark SQL functions.

Protected entities are detected with regular expressions. A term's disclosure risk is the fraction of the entity's
information content it reveals (Sánchez and Batet, "C-sanitized", 2016), with probabilities taken from the corpus:

    disclosure = PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / -log p(entity)

This is 0 for an unrelated term and 1 for a term that only ever appears in texts with the entity. Documents without
a match are never shuffled, and duplicate texts are analysed only once.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mostrador.functions.logic import is_true, once
from mostrador.llm.frames import (
    pack_passthrough_columns,
    restore_passthrough_columns,
    stored,
)
from mostrador.llm.terms import (
    TERM_PATTERN,
    compute_document_frequencies,
    extract_terms,
)
from mostrador.operators.joins import skew_join, union_all

# Lookbehinds and possessive quantifiers change no matches; they keep time linear and stack depth constant on long runs.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
REDACTION_PLACEHOLDER = "[REDACTED]"
_STEM_LENGTH = 3
_BROADCAST_TERMS = 100_000
_SPANS_TYPE = (
    "array<struct<start: bigint, end: bigint, kind: string, replacement: string>>"
)


def sanitise(
    docs: DataFrame,
    names: Sequence[str] = (),
    threshold: float = 0.9,
    min_texts: int = 1,
) -> DataFrame:
    """Return ``docs`` with ``text`` sanitised and a ``spans`` column listing the replaced ranges of the original.

    Detects emails, IP addresses (octets up to 255), card numbers (13 to 19 digits that pass the Luhn check),
    international phone numbers (9 to 15 digits) and the given ``names``. Each becomes a tag such as ``[EMAIL]``.

    A term co-occurs with an entity if both appear in the same text, at any distance. If it does so in at least
    ``min_texts`` distinct texts and its disclosure risk reaches ``threshold``, it is replaced throughout those texts.
    It is generalised to its prefix plus ``*`` if the prefix is too common to disclose any entity in the text, and
    fully redacted otherwise.

    Each span has a ``start`` and an exclusive ``end`` in code points, a ``kind`` (the entity type, or ``term``) and a
    ``replacement``. Entities of different kinds may overlap; all are listed, but only the first one's tag is
    written. Texts without an entity, including null and empty ones, are unchanged and have no spans. Document ids
    are not used. All rows and columns are preserved, except that an existing ``spans`` column is overwritten. Long
    texts are not truncated, and empty input produces empty output.
    """
    patterns = PATTERNS | ({"name": _build_names_pattern(names)} if names else {})
    rows = docs.select("text", pack_passthrough_columns())
    has_match = _has_match(patterns)
    key = F.unhex(F.sha2("text", 256)).alias("key")
    texts = stored(
        rows.filter(has_match)
        .groupBy("text")
        .agg(F.count("*").alias("copies"))
        .select("*", key)
    )
    mentions = stored(_find_mentions(texts, patterns))
    terms = _find_disclosing_terms(rows, texts, mentions, threshold, min_texts)
    edits = _build_edits(mentions.select(*terms.columns).unionByName(terms))

    empty_spans = F.array().cast(_SPANS_TYPE)
    spans = F.transform(
        "edits", lambda edit: edit.dropFields("byte_start", "kept_from")
    )
    redacted = skew_join(
        rows.filter(has_match).select("row", key, "text"), edits, "key"
    ).select(
        F.coalesce(_apply_edits(), "text").alias("text"),
        "row",
        F.coalesce(spans, empty_spans).alias("spans"),
    )
    return restore_passthrough_columns(
        rows.filter(~has_match).withColumn("spans", empty_spans).unionByName(redacted),
        "text",
        "spans",
    )


def _build_names_pattern(names: Sequence[str]) -> str:
    longest_first = sorted(names, key=len, reverse=True)
    return rf"(?iu)(?<![\p{{L}}\p{{N}}])(?:{'|'.join(map(re.escape, longest_first))})(?![\p{{L}}\p{{N}}])"


def _has_match(patterns: Mapping[str, str]) -> Column:
    """Return whether any pattern matches. Cheap checks for a required character skip the full regex for most texts."""
    text = F.col("text")
    numeric_pattern = "|".join(patterns[kind] for kind in ("ip", "card", "phone"))
    is_match = (text.contains("@") & text.rlike(patterns["email"])) | (
        text.rlike("[0-9]") & text.rlike(numeric_pattern)
    )
    return F.coalesce(
        is_match | text.rlike(patterns["name"]) if "name" in patterns else is_match,
        F.lit(False),
    )


def _extract_matches(pattern: str) -> Column:
    """Return an array of the matches in ``text``, each with its ``value`` and the unmatched ``gap`` before it."""

    def zip_with_matches(gaps: Column) -> Column:
        def build_match(value: Column, index: Column) -> Column:
            return F.struct(gaps[index].alias("gap"), value.alias("value"))

        return F.transform(F.regexp_extract_all("text", F.lit(pattern), 0), build_match)

    return once(F.split("text", pattern), zip_with_matches)


def _add_match_offsets(matches: DataFrame) -> DataFrame:
    """Replace ``gap`` with character and byte offsets, computed as a running total of gap and match lengths."""
    running_window = (
        Window.partitionBy("key", "kind")
        .orderBy("pos")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    segment = F.concat("gap", "value")
    with_lengths = matches.withColumns(
        {"end": F.length(segment), "byte_end": F.octet_length(segment)}
    ).drop("gap")
    with_ends = with_lengths.withColumns(
        {name: F.sum(name).over(running_window) for name in ("end", "byte_end")}
    )
    return with_ends.withColumns(
        {
            "start": F.col("end") - F.length("value"),
            "byte_start": F.col("byte_end") - F.octet_length("value"),
        }
    )


def _find_mentions(texts: DataFrame, patterns: Mapping[str, str]) -> DataFrame:
    """Return the valid matches, each with a hash of its normalised value as ``entity`` and its ``replacement`` tag."""
    match_exprs = [
        F.struct(F.lit(kind).alias("kind"), _extract_matches(regex).alias("pieces"))
        for kind, regex in patterns.items()
    ]
    matches_by_kind = texts.select("key", "copies", F.inline(F.array(*match_exprs)))
    exploded = matches_by_kind.select("key", "copies", "kind", F.posexplode("pieces"))
    matches = _add_match_offsets(
        exploded.select("key", "copies", "kind", "pos", "col.gap", "col.value")
    )

    kind, digits = F.col("kind"), F.col("digits")
    has_valid_octets = F.forall(
        F.split("value", r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    is_valid = (
        F.when(kind == "ip", has_valid_octets)
        .when(kind == "card", F.length(digits).between(13, 19) & _passes_luhn(digits))
        .when(kind == "phone", F.length(digits).between(9, 15))
        .otherwise(True)
    )
    normalised_value = F.when(kind.isin("card", "phone"), digits).otherwise(
        F.lower("value")
    )
    matches = matches.withColumn(
        "digits", F.regexp_replace("value", "[^0-9]", "")
    ).filter(is_valid)
    tag = F.concat(F.lit("["), F.upper(kind), F.lit("]"))
    return matches.withColumns(
        {"entity": F.xxhash64(kind, normalised_value), "replacement": tag}
    ).drop("digits", "value")


def _passes_luhn(digits: Column) -> Column:
    def to_luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .try_cast("int")
        )

    values = F.transform(F.split(F.reverse(digits), ""), to_luhn_value)
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def _find_disclosing_terms(
    corpus: DataFrame,
    texts: DataFrame,
    mentions: DataFrame,
    threshold: float,
    min_texts: int,
) -> DataFrame:
    """Return the offsets and replacements of terms that disclose an entity in the same text."""
    num_docs = F.lit(float(corpus.count()))
    frequencies = stored(
        compute_document_frequencies(corpus).withColumn(
            "stem", F.substring("term", 1, _STEM_LENGTH)
        )
    )

    def count_with_min_support(
        df: DataFrame, keys: Sequence[str], count_col: str, *extra_aggs: Column
    ) -> DataFrame:
        counts = df.groupBy(*keys).agg(
            F.sum("copies").alias(count_col), F.count("*").alias("texts"), *extra_aggs
        )
        return counts.filter(F.col("texts") >= min_texts).drop("texts")

    def discloses(joint_docs_col: str, term_docs_col: str) -> Column:
        information_content = F.log(num_docs / F.col("entity_docs"))
        return (
            F.try_divide(
                F.log(F.col(joint_docs_col) / F.col(term_docs_col))
                + information_content,
                information_content,
            )
            >= threshold
        )

    # Entities in the same set of texts are disclosed by the same terms, so a long address list collapses to one entity.
    text_set_hash = F.bit_xor(F.xxhash64("key")).alias("same_texts")
    distinct_mentions = mentions.select("key", "copies", "entity").distinct()
    entities = skew_join(
        distinct_mentions,
        count_with_min_support(
            distinct_mentions, ["entity"], "entity_docs", text_set_hash
        ),
        "entity",
        "inner",
    )
    entities = stored(
        entities.selectExpr(
            "key", "copies", "same_texts AS entity", "entity_docs"
        ).distinct()
    )

    # Prune pairs that would miss the threshold even if the term appeared in all of the entity's documents.
    # The most frequent terms are pruned before any shuffle, against the text's most frequent entity; the rest after it.
    may_disclose = discloses("entity_docs", "term_docs")
    top_terms = F.broadcast(
        frequencies.drop("stem").orderBy(F.desc("term_docs")).limit(_BROADCAST_TERMS)
    )
    # An entity that appears in every document has zero information content, so no term can disclose it.
    max_entity_docs = (
        entities.filter(F.col("entity_docs") < num_docs)
        .groupBy("key")
        .agg(F.max("entity_docs").alias("entity_docs"))
    )
    terms = texts.join(max_entity_docs, "key")
    terms = terms.select(
        "key",
        "copies",
        "entity_docs",
        F.explode(F.array_distinct(extract_terms("text"))).alias("term"),
    )
    terms = terms.join(top_terms, "term", "left").filter(
        F.isnull("term_docs") | may_disclose
    )
    terms = stored(terms.drop("term_docs"))

    # Likewise, terms with the same texts and frequency form one class, e.g. all terms unique to one text. A term with
    # exactly the same texts as an entity, e.g. part of an address, discloses it and can skip the join with the others.
    class_keys = ["same_texts", "term_docs"]
    candidate_terms = skew_join(
        terms,
        terms.groupBy("term").agg(text_set_hash).join(frequencies, "term"),
        "term",
        "inner",
    )
    candidate_terms = stored(candidate_terms.filter(may_disclose))
    entity_text_sets = entities.selectExpr(
        "entity AS same_texts", "entity_docs"
    ).distinct()
    term_classes = skew_join(
        candidate_terms.select("key", *class_keys).distinct(),
        entity_text_sets,
        "same_texts",
    )
    term_classes = stored(
        term_classes.select("key", *class_keys, is_true(may_disclose).alias("certain"))
    )
    cooccurrences = stored(
        skew_join(term_classes.filter("NOT certain"), entities, "key", "inner").filter(
            may_disclose
        )
    )
    disclosing_pairs = count_with_min_support(
        cooccurrences, ["entity", "entity_docs", *class_keys], "together"
    ).filter(discloses("together", "term_docs"))
    disclosing_classes = union_all(
        [
            term_classes.filter("certain"),
            skew_join(
                cooccurrences, disclosing_pairs, ["entity", *class_keys], "left_semi"
            ),
        ]
    )

    # A stem is in at least as many documents as its most frequent term, so this can only overestimate its disclosure.
    stems = frequencies.groupBy("stem").agg(F.max("term_docs").alias("stem_docs"))
    is_safe_stem = (F.col("stem") != F.col("term")) & ~discloses(
        "entity_docs", "stem_docs"
    )
    disclosing_terms = skew_join(
        candidate_terms.join(
            disclosing_classes.select("key", *class_keys).distinct(),
            ["key", *class_keys],
        ),
        stems,
        "stem",
    )
    disclosing_terms = disclosing_terms.withColumn(
        "replacement",
        F.when(is_safe_stem, F.concat("stem", F.lit("*"))).otherwise(
            REDACTION_PLACEHOLDER
        ),
    )
    replacement_map = F.map_from_entries(
        F.collect_list(F.struct("term", "replacement"))
    ).alias("replacements")
    occurrences = _add_match_offsets(
        _find_term_occurrences(
            texts.join(disclosing_terms.groupBy("key").agg(replacement_map), "key")
        )
    )
    return occurrences.select(
        "key", "start", "end", "kind", "replacement", "byte_start", "byte_end"
    )


def _find_term_occurrences(texts: DataFrame) -> DataFrame:
    """Return one row per occurrence of a term in the text's ``replacements``. Other terms are merged into the gaps."""
    tokens = F.col("pieces")
    occurrences = F.col("uses")

    def look_up_replacement(token: Column, index: Column) -> Column:
        return F.struct(
            index.alias("place"),
            F.col("replacements")[F.lower(token.value)].alias("replacement"),
        )

    def merge_preceding_gaps(occurrence: Column, occurrence_index: Column) -> Column:
        def get_skipped_text(index: Column) -> Column:
            return F.concat_ws(
                "",
                tokens[index].gap,
                F.when(index < occurrence.place, tokens[index].value),
            )

        first_index = F.coalesce(
            F.get(occurrences, occurrence_index - 1).place + 1, F.lit(0)
        )
        gap = F.array_join(
            F.transform(F.sequence(first_index, occurrence.place), get_skipped_text), ""
        )
        return F.struct(
            occurrence_index.alias("pos"),
            gap.alias("gap"),
            tokens[occurrence.place].value,
            occurrence.replacement,
        )

    # Exploding a single-element array stops the optimiser from inlining these arrays into the lambdas that index them.
    tokenised = texts.select(
        "key",
        "replacements",
        F.explode(F.array(_extract_matches(TERM_PATTERN))).alias("pieces"),
    )
    matched_tokens = F.filter(
        F.transform(tokens, look_up_replacement), lambda x: x.replacement.isNotNull()
    )
    with_occurrences = tokenised.select(
        "key", "pieces", F.explode(F.array(matched_tokens)).alias("uses")
    )
    rows = with_occurrences.select(
        "key", F.lit("term"), F.inline(F.transform(occurrences, merge_preceding_gaps))
    )
    return rows.toDF("key", "kind", "pos", "gap", "value", "replacement")


def _build_edits(spans: DataFrame) -> DataFrame:
    """Collect each text's spans in order, each with the byte offset where the unchanged text before it starts."""
    span_window = Window.partitionBy("key").orderBy(
        "start", F.desc("end"), F.col("kind") == "term", "kind"
    )
    preceding_window = span_window.rowsBetween(Window.unboundedPreceding, -1)
    is_entity = F.col("kind") != "term"
    prev_span_end = F.coalesce(F.max("byte_end").over(preceding_window), F.lit(0))
    prev_entity_end = F.coalesce(
        F.max(F.when(is_entity, F.col("byte_end"))).over(preceding_window), F.lit(0)
    )
    # An entity keeps its tag even if it starts inside a replaced term.
    needs_tag = is_entity & (F.col("byte_start") >= prev_entity_end)
    resolved_spans = spans.withColumn(
        "kept_from",
        F.when(needs_tag, F.least(prev_span_end, "byte_start")).otherwise(
            prev_span_end
        ),
    )
    resolved_spans = resolved_spans.filter("kind != 'term' OR byte_end > kept_from")
    edit = F.struct("start", "end", "kind", "replacement", "byte_start", "kept_from")
    return resolved_spans.groupBy("key").agg(
        F.sort_array(F.collect_list(edit)).alias("edits"),
        F.max("byte_end").alias("rest"),
    )


def _apply_edits() -> Column:
    """Apply ``edits`` to ``text`` using byte offsets, which unlike character offsets need no scan to resolve."""

    def apply_to_bytes(text_bytes: Column) -> Column:
        def render_edit(edit: Column) -> Column:
            gap = F.substr(
                text_bytes, edit.kept_from + 1, edit.byte_start - edit.kept_from
            ).cast("string")
            return F.when(
                edit.byte_start >= edit.kept_from, F.concat(gap, edit.replacement)
            )

        suffix = F.substr(text_bytes, F.col("rest") + 1).cast("string")
        return F.concat(F.array_join(F.transform("edits", render_edit), ""), suffix)

    return once(F.col("text").cast("binary"), apply_to_bytes)
