"""Remove per-host boilerplate lines and flag documents that are low quality or have too little content left.

Line counting shuffles only hashes and uses map-side partial aggregation, so neither a large host nor a line that
appears on every page causes task skew.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count_distinct,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from impactband.functions.binding import bind
from impactband.llm.columns import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    content_key,
    unique_column_name,
    text_or_empty,
)
from impactband.llm.joins import join_lookup
from impactband.llm.text_signals import SIGNALS, text_signals
from impactband.runtime import checkpoint_to_table, scratch_folder, ship_package


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A text fails the base checks if it has fewer than ``min_words`` words, or over ``max_repeat_percent`` of them are in
    repeated n-grams. A line is boilerplate if it appears in more than ``line_share`` of its host's non-blank documents;
    that threshold is clamped between ``min_line_limit`` and ``max_line_limit`` documents. A document is ``depleted`` if
    boilerplate removal leaves fewer than ``min_words`` words or less than ``min_kept_share`` of its original words.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    line_share: float = 0.01
    min_line_limit: int = 10
    max_line_limit: int = 1000
    min_kept_share: float = 0.3


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add the :func:`text_signals` counts and the quality filter results to every row.

    The results are ``base_failed``, ``n_lines_removed``, ``n_words_removed``, ``depleted``, ``kept`` (neither failed
    nor depleted) and ``clean_text``, the text without its boilerplate lines. Lines are compared after lower-casing,
    replacing numbers with 0 and collapsing whitespace; blank lines are never removed. Identical texts within a host
    count as one document, so duplicates do not inflate line frequencies. Null hosts are treated as a single host. A
    null or empty text fails and is left unchanged.
    """
    ship_package(docs.sparkSession)
    removed_col = unique_column_name(docs, "removed")
    signals_col = unique_column_name(docs, "signals")
    boilerplate = _find_boilerplate_lines(docs, host_col, rules)
    # Compute signals before the join so the text column can be pruned unless the caller selects it.
    df = docs.withColumn(signals_col, text_signals(col("text")))
    df = join_lookup(
        df,
        removed_col,
        content_key(host_col),
        boilerplate,
        col("doc_id"),
        value_bytes=4 * size("value.lines"),
    )

    counts = {name: col(signals_col)[name] for name in SIGNALS}
    n_words = counts["n_words"]
    removed_lines = col(removed_col)["lines"]
    n_removed = coalesce(col(removed_col)["n_words"], lit(0))
    n_remaining = n_words - n_removed
    base_failed = (n_words < rules.min_words) | (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * n_words
    )
    depleted = (n_removed > 0) & (
        (n_remaining < rules.min_words) | (n_remaining < rules.min_kept_share * n_words)
    )
    result_columns = {
        "base_failed": base_failed,
        "n_lines_removed": coalesce(array_size(removed_lines), lit(0)).cast("long"),
        "n_words_removed": n_removed,
        "depleted": depleted,
        "kept": ~base_failed & ~depleted,
        "clean_text": when(removed_lines.isNull(), col("text")).otherwise(
            _remove_lines(col("text"), removed_lines)
        ),
    }
    return df.withColumns(counts | result_columns).drop(removed_col, signals_col)


def _normalise_line(line: Column) -> Column:
    # Most whitespace is single spaces, which the pattern skips to avoid needless replacements.
    collapsed = regexp_replace(line, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " ")
    return lower(regexp_replace(trim(collapsed), "[0-9]+", "0"))


def _explode_and_hash_lines(docs: DataFrame, host_col: str) -> DataFrame:
    """Return one row per non-blank line: document, host, line number, word count and a hash of host and content."""
    texts = docs.select(
        "doc_id",
        content_key(host_col).alias("document"),
        xxhash64(host_col).alias("host"),
        "text",
    )
    lines = texts.select(
        "*", posexplode(split(text_or_empty(), "\n")).alias("number", "line")
    ).drop("text")
    non_blank_lines = lines.filter(col("line").rlike(WORD_PATTERN)).withColumn(
        "line", _normalise_line(col("line"))
    )
    n_spaces = octet_length("line") - octet_length(replace("line", lit(" ")))
    return non_blank_lines.withColumns(
        {"n_words": n_spaces + 1, "key": xxhash64("host", "line")}
    ).drop("line")


def _find_boilerplate_lines(
    docs: DataFrame, host_col: str, rules: QualityRules
) -> DataFrame:
    """Build a :func:`join_lookup` table of each document's boilerplate line numbers and their total word count."""
    with scratch_folder(docs.sparkSession) as scratch:
        lines = checkpoint_to_table(_explode_and_hash_lines(docs, host_col), scratch)
        threshold = least(
            count_distinct("document") * rules.line_share, lit(rules.max_line_limit)
        )
        host_thresholds = checkpoint_to_table(
            lines.groupBy(col("host").alias("key")).agg(threshold.alias("value")),
            scratch,
        )

        doc_frequencies = lines.groupBy("host", "key").agg(
            count_distinct("document").alias("value")
        )
        frequent_lines = doc_frequencies.filter(col("value") > rules.min_line_limit)
        frequent_lines = join_lookup(
            frequent_lines, "limit", col("host"), host_thresholds, col("key")
        )
        frequent_lines = checkpoint_to_table(
            frequent_lines.filter(col("value") > col("limit")), scratch
        )

        joined = join_lookup(
            lines, "n_documents", col("key"), frequent_lines, struct("doc_id", "number")
        )
        boilerplate = (
            joined.filter("n_documents IS NOT NULL")
            .select("document", "number", "n_words")
            .distinct()
        )
        summary = struct(
            collect_list("number").alias("lines"), F.sum("n_words").alias("n_words")
        )
        return checkpoint_to_table(
            boilerplate.groupBy(col("document").alias("key")).agg(
                summary.alias("value")
            )
        )


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), line_numbers
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    return bind(split(text, "\n"), join_remaining_lines)
