"""Title tokenization and n-grams. Titles are never truncated and are only read by built-in Spark expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    java_method,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    regexp_replace,
    substring_index,
    when,
)

from impactband.functions.binding import bind

CHAR_NGRAM_LENGTHS = (3, 4, 5)

_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# Applied to space-joined tokens: the lookahead captures two tokens, but each match consumes only one.
_BIGRAM_PATTERN = r"\G(?=([^ ]++ [^ ]++))[^ ]++ "


def is_blank(text: Column) -> Column:
    """Return whether the text is null, empty or only Unicode whitespace."""
    return text.isNull() | ~text.rlike(r"\P{IsWhite_Space}")


def last_segment(url: Column) -> Column:
    """Return the substring after the last slash, or the whole string if there is none."""
    return substring_index(url, "/", -1)


def lower_text(text: Column) -> Column:
    """Lowercase the text, treating null as an empty string."""
    return lower(coalesce(text.cast("string"), lit("")))


def remove_accents(text: Column) -> Column:
    """Apply NFKD normalization to non-null text and remove combining marks.

    Spark has no Unicode normalization function, but it bundles ICU. Calling ICU keeps the work in the JVM;
    pure ASCII text skips the call.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(True)
    )
    is_ascii = octet_length(text) == F.length(text)
    return when(is_ascii, text).otherwise(regexp_replace(decomposed, r"\p{M}+", ""))


def tokens(text: Column, strip_accents: bool = True) -> Column:
    """Extract lowercase tokens of two or more letters, digits or underscores."""
    lowered = lower_text(text)
    return regexp_extract_all(
        remove_accents(lowered) if strip_accents else lowered, lit(_TOKEN_PATTERN), 0
    )


def word_terms(text: Column, strip_accents: bool = True) -> Column:
    """Return all word unigrams followed by all bigrams."""
    return bind(
        tokens(text, strip_accents),
        lambda words: concat(
            words, regexp_extract_all(array_join(words, " "), lit(_BIGRAM_PATTERN), 1)
        ),
    )


def char_terms(text: Column) -> Column:
    """Extract character n-grams of 3 to 5 code points from each word, padded with one space on each side.

    An n-gram lies within one padded word if and only if it has no interior space. A regex lookahead
    finds these n-grams, including overlapping ones, without splitting the title.
    """
    normalized = regexp_replace(lower_text(text), r"\p{IsWhite_Space}+", " ")
    patterns = [
        lit(f"(?s)(?=(.{'[^ ]' * (length - 2)}.)).") for length in CHAR_NGRAM_LENGTHS
    ]
    return bind(
        concat(lit(" "), normalized, lit(" ")),
        lambda padded: concat(
            *[regexp_extract_all(padded, pattern, 1) for pattern in patterns]
        ),
    )


def whitespace_tokenize(text: Column) -> Column:
    """Lowercase the text and split it on whitespace, using the same word boundaries as :func:`char_terms`."""
    return regexp_extract_all(lower_text(text), lit(r"\P{IsWhite_Space}+"), 0)


def char_terms_of_word(word: str) -> list[str]:
    """Return the :func:`char_terms` n-grams for a single word from :func:`whitespace_tokenize`."""
    padded = f" {word} "
    return [
        padded[i : i + length]
        for length in CHAR_NGRAM_LENGTHS
        for i in range(len(padded) - length + 1)
    ]
