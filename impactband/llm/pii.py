"""Pseudonymize PII and secrets with keyed surrogates of the same type, using only built-in DataFrame functions.

Each entity maps to one surrogate across the corpus, formatted to match each mention. Surrogates are derived from
the key and the entity, so they can be generated independently per row. They are then checked for collisions across
the corpus: any that equals a real entity or another entity's surrogate is regenerated. Only those few retries are
joined back to the documents.
"""

import hashlib
from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode_outer,
    format_string,
    lit,
    map_from_entries,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    split,
    struct,
    to_json,
    transform,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from impactband.functions.binding import bind
from impactband.llm.columns import content_key, unique_column_name
from impactband.llm.joins import join_lookup
from impactband.llm.pii_entities import (
    NAME,
    WORD_END,
    WORD_START,
    EntityType,
    entity_types,
    keyed_seed,
    scramble,
)
from impactband.llm.pii_words import GIVEN_NAMES
from impactband.runtime import checkpoint_to_table, scratch_folder
from impactband.sources.storage import ScratchDir

MAX_SURROGATE_ATTEMPTS = 12


class Surrogates:
    """Builds column expressions that detect entities and replace them using a given key."""

    def __init__(
        self, key: bytes, given_names: Mapping[tuple[str, str], Sequence[str]]
    ):
        self._key = key
        self._types = entity_types(key, given_names)
        alternatives = (
            f"{entity_type.before}(?:{entity_type.lead})(?:{entity_type.value}){entity_type.after}"
            for entity_type in self._types
        )
        self._pattern = f"{WORD_START}(?:{'|'.join(alternatives)})"

    def mentions(self, text: Column, pattern: Column | None = None) -> Column:
        """Extract the mentions in a text, each with its ``lead``, ``value``, ``type`` and ``canonical`` form."""
        matches = regexp_extract_all(
            text, lit(self._pattern) if pattern is None else pattern, 0
        )
        return transform(matches, lambda mention: self._parse(mention))

    def drawn(self, entity: Column, attempt: Column) -> Column:
        """Generate an entity's surrogate, in canonical form, for the given attempt."""

        def generate_from_seed(seed: Column) -> Column:
            canonical = entity["canonical"]
            return bind(
                scramble(canonical, seed),
                lambda scrambled: self._by_type(
                    entity,
                    lambda entity_type: entity_type.surrogate(
                        canonical, scrambled, seed
                    ),
                ),
            )

        return bind(self._seed(entity, attempt), generate_from_seed)

    def rewrite(self, text: Column, retries: Column) -> Column:
        """Return a struct of the rewritten ``text`` and the replaced mentions' ``types``, or null if nothing matches.

        A name that appears in full or with a title is also replaced everywhere else in the same text.
        """

        def replace_matches(pattern: Column) -> Column:
            def build_result(mentions: Column) -> Column:
                replacements = transform(
                    mentions, lambda mention: self._written(mention, retries)
                )
                parts = zip_with(
                    split(text, pattern),
                    replacements,
                    lambda segment, replacement: concat_ws("", segment, replacement),
                )
                replaced = F.filter(
                    mentions, lambda mention: mention["canonical"].isNotNull()
                )
                return struct(
                    array_join(parts, "").alias("text"), replaced["type"].alias("types")
                )

            return bind(self.mentions(text, pattern), build_result)

        def replace_including_bare_names(matches: Column) -> Column:
            names = array_distinct(
                F.filter(matches, lambda mention: mention.rlike(f"^{NAME}$"))
            )
            bare_name_pattern = concat(
                lit(f"|{WORD_START}(?:"), array_join(names, "|"), lit(f"){WORD_END}")
            )
            pattern = concat_ws(
                "", lit(self._pattern), when(size(names) > 0, bare_name_pattern)
            )
            return when(size(matches) > 0, bind(pattern, replace_matches))

        return bind(
            regexp_extract_all(text, lit(self._pattern), 0),
            replace_including_bare_names,
        )

    def _parse(self, mention: Column) -> Column:
        def parse_as_type(entity_type: EntityType, pattern: str) -> Column:
            lead, value = (regexp_extract(mention, pattern, group) for group in (1, 2))
            fields = {
                "lead": lead,
                "value": value,
                "type": lit(entity_type.name),
                "canonical": entity_type.canonical(value),
            }
            return struct(*(field.alias(name) for name, field in fields.items()))

        anchored_patterns = (
            (entity_type, rf"\A({entity_type.lead})({entity_type.value})\z")
            for entity_type in self._types
        )
        return coalesce(
            *(
                when(mention.rlike(pattern), parse_as_type(entity_type, pattern))
                for entity_type, pattern in anchored_patterns
            )
        )

    def _by_type(
        self, entity: Column, build_expr: Callable[[EntityType], Column]
    ) -> Column:
        types_by_name = {entity_type.name: entity_type for entity_type in self._types}
        return coalesce(
            *(
                when(entity["type"] == name, build_expr(entity_type))
                for name, entity_type in types_by_name.items()
            )
        )

    def _seed(self, entity: Column, attempt: Column) -> Column:
        return keyed_seed(self._key, concat_ws(":", attempt, _label(entity)))

    def _written(self, mention: Column, retries: Column) -> Column:
        def format_like_mention(surrogate: Column) -> Column:
            return self._by_type(
                mention,
                lambda entity_type: entity_type.written_like(
                    mention["value"], surrogate
                ),
            )

        attempt = coalesce(try_element_at(retries, _label(mention)), lit(0))
        fallback_tag = format_string(
            "[%s-%.32s]", mention["type"], self._seed(mention, attempt)
        )
        value = when(mention["canonical"].isNull(), mention["value"]).when(
            attempt == MAX_SURROGATE_ATTEMPTS, fallback_tag
        )
        return concat(
            mention["lead"],
            value.otherwise(bind(self.drawn(mention, attempt), format_like_mention)),
        )


def replace_personal_data(
    docs_df: DataFrame,
    key: str | None = None,
    given_names: Mapping[tuple[str, str], Sequence[str]] = GIVEN_NAMES,
) -> DataFrame:
    """Pseudonymize ``text`` and add ``n_entities`` (the number of mentions replaced) and their sorted ``entity_types``.

    Detects email and IP addresses, phone, card and national ID numbers, secrets, and names that begin with one of
    ``given_names`` or follow a title. Surrogates preserve a mention's length, case, script and separators, a card's
    checksum validity and a name's gender. If a format has so few values that all ``MAX_SURROGATE_ATTEMPTS`` attempts
    collide, the surrogate falls back to a keyed tag such as ``[ipv4-...]``.

    Pass a ``key`` to get consistent surrogates across corpora. By default, it is derived from all original texts that
    contain an entity. The key appears in the query plan, so event logs are as sensitive as the key itself.

    Null, empty and PII-free texts are unchanged, and identical texts remain identical.
    """
    with scratch_folder(docs_df.sparkSession) as scratch:
        # Use explode_outer: for a plain explode, Spark infers a filter that would run the regex twice per text.
        exploded_mention = explode_outer(
            Surrogates(b"", given_names).mentions(col("text"))
        ).alias("mention")
        mentions_df = docs_df.select(
            content_key().alias("key"), "doc_id", "text"
        ).select("key", "doc_id", exploded_mention)
        mentions_df = mentions_df.select(
            "key", "doc_id", "mention.type", "mention.canonical"
        ).dropna(subset="canonical")
        mentions_df = checkpoint_to_table(mentions_df, scratch)
        surrogates = Surrogates(
            key.encode() if key else _derive_corpus_key(mentions_df), given_names
        )

        entity_key = _label(struct("type", "canonical"))
        retries_df = _resolve_surrogate_collisions(
            mentions_df.select("type", "canonical").distinct(), surrogates, scratch
        )
        retries_df = retries_df.select(
            entity_key.alias("key"), col("draw").alias("value")
        )
        retried_mentions_df = join_lookup(
            mentions_df, "draw", entity_key, retries_df, col("doc_id")
        ).dropna(subset="draw")
        retries_by_text = map_from_entries(
            collect_set(struct(entity_key, "draw"))
        ).alias("value")
        retries_by_text = checkpoint_to_table(
            retried_mentions_df.groupBy("key").agg(retries_by_text)
        )

    retries_col = unique_column_name(docs_df, "redraws")
    rewritten_col = unique_column_name(docs_df, "new")
    joined_df = join_lookup(
        docs_df,
        retries_col,
        content_key(),
        retries_by_text,
        col("doc_id"),
        octet_length(to_json("value")),
    )
    joined_df = joined_df.withColumn(
        rewritten_col, surrogates.rewrite(col("text"), col(retries_col))
    )
    types = coalesce(col(rewritten_col)["types"], array().cast("array<string>"))
    output_columns = {
        "text": coalesce(col(rewritten_col)["text"], "text"),
        "n_entities": size(types).cast("long"),
        "entity_types": sort_array(array_distinct(types)),
    }
    return joined_df.withColumns(output_columns).drop(retries_col, rewritten_col)


def _label(entity: Column) -> Column:
    return concat_ws(":", entity["type"], entity["canonical"])


def _derive_corpus_key(mentions_df: DataFrame) -> bytes:
    """Derive a key that is independent of row order and can only be reproduced from the original texts."""
    xor_hashes = [bit_xor(xxhash64(lit(seed), "key")) for seed in range(4)]
    return hashlib.sha256(
        repr(
            tuple(mentions_df.select("key").distinct().agg(*xor_hashes).first())
        ).encode()
    ).digest()


def _resolve_surrogate_collisions(
    entities_df: DataFrame, surrogates: Surrogates, scratch: ScratchDir
) -> DataFrame:
    """Return the entities whose initial surrogate collides, with the first collision-free attempt as ``draw``.

    ``draw`` is ``MAX_SURROGATE_ATTEMPTS`` if every attempt collides. Given names are permuted within their lists,
    so they stay distinct without a collision check.
    """
    pending_df = checkpoint_to_table(
        entities_df.filter(col("type") != "given_name").withColumn("draw", lit(0)),
        scratch,
    )
    reserved_df = pending_df.select("type", col("canonical").alias("surrogate"))
    surrogate = surrogates.drawn(struct("type", "canonical"), col("draw"))
    is_first = (
        row_number().over(Window.partitionBy("type", "surrogate").orderBy("canonical"))
        == 1
    )
    resolved_dfs = []
    for _ in range(MAX_SURROGATE_ATTEMPTS):
        candidates_df = pending_df.withColumn("surrogate", surrogate)
        candidates_df = candidates_df.join(
            reserved_df.withColumn("is_taken", lit(True)), ["type", "surrogate"], "left"
        )
        candidates_df = checkpoint_to_table(
            candidates_df.withColumn("won", is_first & col("is_taken").isNull()),
            scratch,
        )
        reserved_df = reserved_df.union(
            candidates_df.filter("won").select("type", "surrogate")
        )
        resolved_dfs.append(
            candidates_df.filter("won AND draw > 0").select("type", "canonical", "draw")
        )
        pending_df = candidates_df.filter("NOT won").select(
            "type", "canonical", (col("draw") + 1).alias("draw")
        )
        if pending_df.isEmpty():
            break
    return reduce(DataFrame.union, resolved_dfs, pending_df)
