"""Text expressions for search terms, trigrams and numeric strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Spanish articles, prepositions and other words too common to be useful in search.
STOP_WORDS = "a al con de del el en es la las los para por sin su tu un una y".split()

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *([+-]?)([0-9]+)(?:\.([0-9]+))? *\z"


@F.arrow_udf(StringType())
def _decompose(text: pa.Array) -> pa.Array:
    """Apply Unicode NFD normalisation, which has no Spark built-in."""
    return pc.utf8_normalize(text, "NFD")


def words(text: Column) -> Column:
    """Tokenise ``text`` into lowercase alphanumeric words with accents removed."""
    return _extract_unaccented_words(_decompose(F.lower(text)))


def terms(text: Column) -> Column:
    """Extract search terms from ``text`` by tokenising, removing stop words and stemming.

    Stemming strips the plural ``s`` and then the gender vowel, as long as at least three characters remain.
    """
    return _stem_words(words(text))


def search_terms(spark: SparkSession, text: str) -> list[str]:
    """Return the ``terms`` of a string literal. Spark evaluates them during planning, so no job is triggered."""
    single_row_df = spark.sql("VALUES (0)")
    decomposed = pc.utf8_normalize(
        single_row_df.select(F.lower(F.lit(text))).first()[0], "NFD"
    ).as_py()
    return single_row_df.select(
        _stem_words(_extract_unaccented_words(F.lit(decomposed)))
    ).first()[0]


def _extract_unaccented_words(decomposed: Column) -> Column:
    return F.regexp_extract_all(
        F.regexp_replace(decomposed, r"\p{M}+", ""), F.lit(r"[\p{L}\p{Nd}]+"), 0
    )


def _stem_words(unaccented_words: Column) -> Column:
    content_words = F.filter(unaccented_words, lambda word: ~word.isin(STOP_WORDS))
    return F.transform(
        content_words,
        lambda word: F.regexp_replace(word, r"\A(.{3,}?)[aeo]?s?\z", "$1"),
    )


def fold_case(text: Column) -> Column:
    """Lowercase ``text`` while preserving substring matches.

    Greek final sigma is mapped to regular sigma, because lowercasing chooses between the two based on context.
    """
    return F.replace(F.lower(text), F.lit("ς"), F.lit("σ"))


def trigrams(texts: pa.Array) -> pa.Array:
    """Return the character trigrams of each text, each encoded as an integer of three 21-bit code points.

    Vectorised over an Arrow batch because allocating a string object per trigram is several times slower.
    """
    texts = texts.fill_null("")
    lengths = pc.utf8_length(texts).to_numpy()
    code_points = np.frombuffer(
        "".join(texts.to_pylist()).encode("utf-32-le"), np.uint32
    ).astype(np.int64)
    row_ids = np.repeat(np.arange(len(texts)), lengths)
    trigram_codes = (
        code_points[:-2] << 42 | code_points[1:-1] << 21 | code_points[2:]
    )[row_ids[:-2] == row_ids[2:]]
    return pa.LargeListArray.from_arrays(
        np.append(0, np.maximum(lengths - 2, 0).cumsum()), trigram_codes
    )


def search_trigrams(text: str) -> list[Column]:
    """Return constant columns for the ``trigrams`` of ``fold_case(text)``, one per input character but the last two."""
    code_points = [
        F.ascii(fold_case(F.lit(text)).substr(index + 1, 1)).cast("bigint")
        for index in range(len(text))
    ]
    triples = zip(code_points, code_points[1:], code_points[2:])
    return [
        F.shiftleft(first, 42) + F.shiftleft(second, 21) + third
        for first, second, third in triples
    ]


def is_integer_string(text: Column) -> Column:
    """Check whether ``text`` is an optional sign followed by ASCII digits, allowing surrounding spaces."""
    return text.rlike(_INTEGER_PATTERN)


def parse_int(text: Column) -> Column:
    """Parse ``text`` as an int. Returns null if it is not an integer string or overflows 32 bits."""
    return F.when(is_integer_string(text), text.try_cast("int"))


def normalize_numeric_string(text: Column) -> Column:
    """Convert a plain decimal string of any length to canonical form. Other strings are returned unchanged."""
    sign, integer, fraction = (
        F.regexp_extract(text, _DECIMAL_PATTERN, group) for group in (1, 2, 3)
    )
    unsigned = F.concat(
        F.lit("0"),
        F.ltrim(integer, F.lit("0")),
        F.lit("."),
        F.rtrim(fraction, F.lit("0")),
        F.lit("0"),
    )
    signed = F.when(
        (sign == "-") & (unsigned != "0.0"), F.concat(sign, unsigned)
    ).otherwise(unsigned)
    return F.when(text.rlike(_DECIMAL_PATTERN), signed).otherwise(text)


def fill(template: str, *values: Column | str) -> Column:
    """Replace each ``{}`` in ``template`` with the next column cast to string. Returns null if any value is null."""
    prefix, *rest = template.split("{}")
    parts = [F.lit(prefix)]
    for value, literal in zip(values, rest, strict=True):
        parts += [
            (F.col(value) if isinstance(value, str) else value).cast("string"),
            F.lit(literal),
        ]
    return F.concat(*parts)
