"""Trimming, Unicode normalization and tokenization."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode has no whitespace beyond U+3000, the ideographic space.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
SPACE_SEPARATORS = "".join(c for c in WHITE_SPACE if unicodedata.category(c) == "Zs")


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace, including tabs and line breaks."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def trim(text: Column) -> Column:
    """Remove leading and trailing Unicode space separators, keeping tabs and line breaks."""
    return F.btrim(text, F.lit(SPACE_SEPARATORS))


def upper_trim(text: Column) -> Column:
    """Trim and convert to uppercase, including accented letters."""
    return F.upper(trim(text))


def decompose(text: Column) -> Column:
    """Normalize to Unicode NFD, where each accent becomes a combining mark after its letter.

    Spark has no built-in for this, but bundles ICU for collations. Calling ICU by reflection
    keeps the data in the JVM, at about a third of the cost of an Arrow UDF.
    """
    compatibility = F.lit(False)
    normalizer = F.lit("com.ibm.icu.text.Normalizer")
    return F.when(
        text.isNotNull(), F.reflect(normalizer, F.lit("decompose"), text, compatibility)
    )


def fold_accents(text: Column) -> Column:
    """Remove diacritics only: 'São' becomes 'Sao', while 'nº' is unchanged."""
    return F.regexp_replace(decompose(text), r"\p{M}+", "")


def match_key(text: Column) -> Column:
    """Normalize text to uppercase, unaccented letters and digits for name matching."""
    return F.upper(F.regexp_replace(decompose(text), "[^A-Za-z0-9]+", ""))


def words(text: Column, min_length: int = 1) -> Column:
    """Split text into lowercase, unaccented alphanumeric tokens, preserving their order."""
    pattern = F.lit(f"[a-z0-9]{{{min_length},}}")
    return F.regexp_extract_all(F.lower(fold_accents(text)), pattern, 0)
