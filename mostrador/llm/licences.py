"""Detect each file's licence from its own text or the nearest ancestor licence file. Uses Spark SQL functions only."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mostrador.llm.frames import stored
from mostrador.llm.licence_templates import TEMPLATES, LicenceTemplate
from mostrador.llm.terms import (
    TERM_PATTERN,
    compute_document_frequencies,
    extract_terms,
)
from mostrador.operators.joins import skew_join

_LICENCE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying|copyright)([-_][^/.]*|\.lesser)?(\.[0-9]+)*(\.(txt|md|rst))?$"
# English stop words, which are not evidence that a line is a licence notice.
_STOP_WORDS = frozenset(
    "a an and are as at be by for from if in is it not of on or that the this to with".split()
)
# This many distinctive terms of a long template, with no out-of-vocabulary word between them, rule out a chance match.
_QUOTED_WORDS = 12
_TAG_NAME = "SPDX-License-Identifier:"
_IDENTIFIER = r"\(*+\w(?:[\w.-]*\w)?\+?\)*+"
_SPDX_TAG_PATTERN = (
    rf"{_TAG_NAME}[ \t]*+({_IDENTIFIER}(?: ++(?:AND|OR|WITH) ++{_IDENTIFIER})*+)"
)


def scan_licences(
    files: DataFrame, templates: Sequence[tuple] = TEMPLATES, threshold: float = 0.6
) -> DataFrame:
    """Return the ``licence`` of every row of ``files`` (``doc_id``, ``path``, ``text``) and how it was detected.

    A file's header is all the lines, at any position, that consist mostly of template vocabulary. Headers, and the
    full text of licence files such as LICENSE or COPYING, are compared with the (licence, wording) ``templates`` by
    TF-IDF cosine similarity, with document frequencies computed over all files. The highest ``similarity`` of at
    least ``threshold`` is selected; ties go to the licence that sorts first. A text missing any of a
    ``LicenceTemplate``'s ``identified_by`` terms cannot match it, however many other words they share. Likewise, a
    file's first SPDX tag overrides a match for a different licence, and is reported even if it has no template.

    A notice may also share its line with any amount of other text. If the header of a regular file has no match,
    its longest matching passage is used instead: either a sentence that consists mostly of template vocabulary,
    or a contiguous run of template words that quotes a template.

    ``origin`` is ``header`` or ``licence_file`` for a file's own licence. Otherwise the licence is ``inherited`` from
    the best-matching licence file in the nearest directory that has one, given by ``licence_path``. An unrecognised
    licence file propagates ``NOASSERTION`` rather than falling back to a licence higher in the directory tree.

    Files without a licence get nulls. Null or empty text has no header, and a null path has no ancestor directories.
    Ids are only passed through, duplicate rows are preserved, other columns are ignored, and empty input returns no rows.
    """
    templates = [LicenceTemplate(*template) for template in templates]
    notice_templates = [template for template in templates if not template.complete]
    files = files.select(
        "doc_id",
        "path",
        "text",
        F.col("path").rlike(_LICENCE_FILE_PATTERN).alias("declares"),
    )
    text_columns = {
        "header": _extract_header(notice_templates),
        "whole": F.when(F.col("declares"), F.col("text")),
    }
    is_regular_file = ~F.col("declares").eqNullSafe(True)
    extracted_columns = text_columns | {
        "passages": F.when(is_regular_file, _extract_passages(notice_templates)),
        "tag": _extract_spdx_tag(),
    }
    extracted = stored(files.withColumns(extracted_columns).drop("text"))
    passage_lists = (
        extracted.select("passages")
        .filter("passages != ''")
        .distinct()
        .withColumn("key", _content_hash("passages"))
    )
    passages = stored(
        passage_lists.select("key", F.explode(F.split("passages", "\n")).alias("text"))
    )
    candidates = extracted.select(
        F.explode(F.array(*text_columns)).alias("text")
    ).union(passages.select("text"))
    candidates = candidates.filter("text != ''").distinct()
    matches = stored(
        _find_best_matches(
            candidates.withColumn("key", _content_hash("text")),
            files,
            templates,
            threshold,
        )
    )

    matched = extracted.withColumns(
        {column: _content_hash(column) for column in (*text_columns, "passages")}
    )
    without_candidates = matched.filter(F.coalesce(*text_columns, "passages").isNull())
    matched = matched.filter(F.coalesce(*text_columns, "passages").isNotNull())
    for column, lookup in {
        **dict.fromkeys(text_columns, matches),
        "passages": _select_longest_matches(passages, matches),
    }.items():
        matched = skew_join(matched, lookup.toDF(column, f"{column}_match"), column)
    detected = matched.withColumn(
        "own", F.coalesce(F.least("header_match", "whole_match"), "passages_match")
    )
    detected = detected.unionByName(without_candidates, allowMissingColumns=True)
    tag_overrides = F.isnotnull("tag") & ~F.col("tag").eqNullSafe(F.col("own.licence"))
    tag_match = F.struct(F.lit(-1.0).alias("negated"), F.col("tag").alias("licence"))
    detected = detected.withColumn(
        "own", F.when(tag_overrides, tag_match).otherwise(F.col("own"))
    )
    return _inherit_directory_licences(
        stored(
            detected.select(
                "doc_id",
                "path",
                "declares",
                "own",
                _parent_directory("path").alias("directory"),
            )
        )
    )


def _content_hash(column: str) -> Column:
    return F.unhex(F.sha2(F.nullif(column, F.lit("")), 256))


def _extract_spdx_tag() -> Column:
    """Extract the first SPDX expression as one string, stripping "-only", "-or-later" and "+" to match the templates."""
    raw_expression = F.when(
        F.col("text").contains(_TAG_NAME),
        F.regexp_extract("text", _SPDX_TAG_PATTERN, 1),
    )
    return F.nullif(
        F.regexp_replace(raw_expression, r"-only\b|-or-later\b|\+", ""), F.lit("")
    )


def _words(templates: Sequence[LicenceTemplate]) -> set[str]:
    return {
        term
        for template in templates
        for term in re.findall(r"[^\W_]+", template.wording.lower())
    }


def _distinctive_terms(words: set[str]) -> list[str]:
    return sorted(
        term for term in words - _STOP_WORDS if len(term) > 1 and not term.isdigit()
    )


def _term_in_sql(words: Iterable[str]) -> str:
    return f"term IN ({', '.join(map(repr, sorted(words))) or 'NULL'})"


def _extract_candidate_parts(
    templates: Sequence[LicenceTemplate], separator: str
) -> Column:
    """Return the distinct parts where at least half the terms, including two distinctive ones, occur in the templates."""
    vocabulary = _words(templates)

    def filter_terms_sql(words: Iterable[str]) -> str:
        return f"filter(terms, term -> {_term_in_sql(words)})"

    predicate_sql = f"2 * size({filter_terms_sql(vocabulary)}) >= size(terms) AND size(array_distinct({filter_terms_sql(_distinctive_terms(vocabulary))})) >= 2"
    terms_sql = f"regexp_extract_all(lower(part), r'{TERM_PATTERN}', 0)"
    parts = F.expr(
        f"filter(split(text, r'{separator}'), part -> exists(array({terms_sql}), terms -> {predicate_sql}))"
    )
    return F.array_distinct(parts)


def _extract_header(templates: Sequence[LicenceTemplate]) -> Column:
    return F.array_join(_extract_candidate_parts(templates, r"\n"), "\n")


def _extract_passages(templates: Sequence[LicenceTemplate]) -> Column:
    """Extract the sentences and runs of template words that may be licence notices, one per line.

    A run ends at the first out-of-vocabulary word, which may be the name of an unknown licence. It must therefore
    contain all the distinctive terms of a short template, or at least ``_QUOTED_WORDS`` of a long one.
    """
    term_sets = {
        tuple(_distinctive_terms(_words([template]))) for template in templates
    } - {()}
    min_run_length = min([_QUOTED_WORDS, *map(len, term_sets)])
    term_sets_sql = (
        ", ".join(
            f"array({', '.join(map(repr, words))})" for words in sorted(term_sets)
        )
        or "array('')"
    )
    has_overlap_sql = (
        f"size(array_intersect(words, terms)) >= least(size(words), {_QUOTED_WORDS})"
    )

    terms_sql = f"regexp_extract_all(lower(text), r'{TERM_PATTERN}', 0)"
    masked_terms_sql = f"transform({terms_sql}, term -> if({_term_in_sql(_words(templates))}, term, ''))"
    runs_sql = f"regexp_extract_all(array_join({masked_terms_sql}, ' ') || ' ', '(?<![^ ])(?:[^ ]++ ){{{min_run_length},}}+', 0)"
    predicate_sql = f"exists(array(split(trim(run), ' ')), terms -> exists(array({term_sets_sql}), words -> {has_overlap_sql}))"
    candidate_runs = F.expr(
        f"filter(array_distinct({runs_sql}), run -> {predicate_sql})"
    )
    return F.array_join(
        F.concat(_extract_candidate_parts(templates, r"[.!?]\s|\n"), candidate_runs),
        "\n",
    )


def _select_longest_matches(passages: DataFrame, matches: DataFrame) -> DataFrame:
    """Select the ``match`` of the longest matched passage per ``key``, so a full notice outranks its fragments."""
    passage_lengths = passages.select(
        "key",
        _content_hash("text").alias("passage"),
        F.size(extract_terms("text")).alias("terms"),
    )
    matched = skew_join(
        passage_lengths, matches.toDF("passage", "match"), "passage", "inner"
    )
    return matched.groupBy("key").agg(
        F.min_by("match", F.struct(-F.col("terms"), "match")).alias("match")
    )


def _find_best_matches(
    candidates: DataFrame,
    corpus: DataFrame,
    templates: Sequence[LicenceTemplate],
    threshold: float,
) -> DataFrame:
    """Return the best ``match`` per matched ``key``, as a (negated similarity, licence) struct where lower is better."""
    doc_frequencies = stored(compute_document_frequencies(corpus))
    idf = F.log((corpus.count() + 1) / (F.coalesce("term_docs", F.lit(0)) + 1)) + 1

    def compute_tfidf(texts: DataFrame, *keys: str) -> DataFrame:
        term_counts = (
            texts.select(*keys, F.explode(extract_terms("text")).alias("term"))
            .groupBy(*keys, "term")
            .count()
        )
        weight = (F.log("count") + 1) * idf
        return skew_join(term_counts, doc_frequencies, "term").select(
            *keys, "term", weight.alias("weight")
        )

    l2_norm = F.sqrt(F.sum(F.col("weight") ** 2))
    template_structs = F.array(
        *(
            F.struct(F.lit(i), *map(F.lit, template[:3]))
            for i, template in enumerate(templates)
        )
    )
    templates_df = corpus.sparkSession.range(1, numPartitions=1).select(
        F.inline(template_structs)
    )
    templates_df = templates_df.toDF("template", "licence", "text", "names")
    templates_df = templates_df.withColumn(
        "names", F.array_distinct(extract_terms("names"))
    )
    template_vectors = stored(
        compute_tfidf(templates_df, "template", "licence", "names")
    )
    template_vectors = template_vectors.join(
        F.broadcast(template_vectors.groupBy("template").agg(l2_norm.alias("norm"))),
        "template",
    )
    term_exprs = (
        "weight / norm AS unit_weight",
        "array_contains(names, term) AS identifies",
        "size(names) AS needed",
    )
    template_vectors = template_vectors.selectExpr(
        "template", "licence", "term", *term_exprs
    )

    candidate_vectors = stored(compute_tfidf(candidates, "key"))
    shared_terms = candidate_vectors.join(
        F.broadcast(template_vectors), "term"
    ).groupBy("key", "template", "licence", "needed")
    dot_products = shared_terms.agg(
        F.expr("sum(weight * unit_weight) AS product"),
        F.count_if("identifies").alias("named"),
    )
    dot_products = dot_products.filter("named = needed")
    similarity = F.round(F.col("product") / F.col("norm"), 9)
    scored = dot_products.join(
        candidate_vectors.groupBy("key").agg(l2_norm.alias("norm")), "key"
    ).filter(similarity >= threshold)
    return scored.groupBy("key").agg(
        F.min(F.struct((-similarity).alias("negated"), "licence")).alias("match")
    )


def _parent_directory(path: str) -> Column:
    """Return the parent directory with empty and "." segments removed. The root directory is an empty string."""
    segments = F.split(path, "/")
    parent_segments = F.filter(
        segments, lambda segment, i: ~segment.isin("", ".") & (i < F.size(segments) - 1)
    )
    return F.array_join(parent_segments, "/")


def _inherit_directory_licences(files: DataFrame) -> DataFrame:
    """Resolve each distinct directory's licence once, by joining its ancestors to directories with a licence file."""
    negated_similarity = F.coalesce("own.negated", F.lit(0.0))
    licence = F.coalesce("own.licence", F.lit("NOASSERTION"))
    best_match = F.min(
        F.struct(negated_similarity.alias("negated"), licence.alias("licence"), "path")
    ).alias("above")
    directory_licences = (
        files.filter("declares")
        .groupBy(F.col("directory").alias("ancestor"))
        .agg(best_match)
    )

    segments = F.split("directory", "/")
    depths = F.sequence(F.lit(0), F.size(segments))
    ancestor_paths = F.transform(
        depths, lambda depth: F.array_join(F.slice(segments, 1, depth), "/")
    )
    directories = files.select("directory").dropna().distinct()
    ancestors = directories.select(
        "directory", F.posexplode(ancestor_paths).alias("depth", "ancestor")
    )
    ancestor_licences = skew_join(ancestors, directory_licences, "ancestor", "inner")
    nearest_licences = ancestor_licences.groupBy("directory").agg(
        F.max_by("above", "depth").alias("above")
    )

    has_own_licence = F.col("own").isNotNull()
    origin = F.when(
        has_own_licence, F.when(F.col("declares"), "licence_file").otherwise("header")
    )
    return skew_join(files, nearest_licences, "directory").select(
        "doc_id",
        "path",
        F.coalesce("own.licence", "above.licence").alias("licence"),
        F.abs(F.coalesce("own.negated", "above.negated")).alias("similarity"),
        origin.when(F.col("above").isNotNull(), "inherited").alias("origin"),
        F.when(has_own_licence, F.col("path"))
        .otherwise(F.col("above.path"))
        .alias("licence_path"),
    )
