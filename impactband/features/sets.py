"""Named feature sets and the block combinations used in ablation studies."""

from dataclasses import dataclass, fields, replace
from typing import Any

from pyspark.sql import DataFrame

from impactband.errors import InvalidRequest, validate_choice
from impactband.features.base import Block
from impactband.features.categories import CategoryBlock
from impactband.features.embeddings import VectorBlock
from impactband.features.numbers import NumberBlock
from impactband.features.terms import TermBlock
from impactband.settings import VECTOR_DIM

WORDS = TermBlock("word", min_df=3, strip_accents=True)
CHARS = TermBlock("char", min_df=5)
SUBFIELD = CategoryBlock("subfield")
TOPIC = CategoryBlock("topic")
REFERENCES = NumberBlock("n_references", log=True)
YEAR = NumberBlock("year")
VENUE = CategoryBlock("venue", group="venue")

METADATA = (SUBFIELD, TOPIC, REFERENCES, YEAR)

TEXT_MODES = ("tfidf", "embeddings", "both")


@dataclass(frozen=True)
class FeatureSet:
    """Configuration for which paper fields a model uses and how the title is represented.

    Categories seen in fewer than ``min_count`` training papers share a rare bucket; raise it to reduce the feature
    count when there are many venues. ``vector_dim`` is the dimension of the cached title embeddings.
    """

    title: bool = False
    metadata: bool = False
    venue: bool = False
    text_mode: str = "tfidf"
    char_terms: bool = True
    min_count: int = VENUE.min_count
    vector_dim: int = VECTOR_DIM

    def blocks(self, vectors: DataFrame | None = None) -> tuple[Block, ...]:
        """Return the enabled blocks in feature order. Text modes that use embeddings require the ``vectors`` cache."""
        validate_choice("text mode", self.text_mode, TEXT_MODES)
        if self.text_mode != "tfidf" and vectors is None:
            raise InvalidRequest(
                "no_vectors",
                f"text mode {self.text_mode!r} needs a cache of title vectors",
            )
        use_tfidf = self.title and self.text_mode != "embeddings"
        enabled_by_block = {
            WORDS: use_tfidf,
            CHARS: use_tfidf and self.char_terms,
            VectorBlock(vectors, self.vector_dim): self.title
            and self.text_mode != "tfidf",
            **dict.fromkeys(METADATA, self.metadata),
            VENUE: self.venue,
        }
        if not any(enabled_by_block.values()):
            raise InvalidRequest(
                "no_blocks",
                "a feature set needs at least one of title, metadata and venue",
            )
        return tuple(
            (
                replace(block, min_count=self.min_count)
                if isinstance(block, CategoryBlock)
                else block
            )
            for block, is_enabled in enabled_by_block.items()
            if is_enabled
        )


# The A sets measure the contribution of the venue; the B sets measure that of the title.
FEATURE_SETS = {
    "A1_all": FeatureSet(title=True, metadata=True, venue=True),
    "A2_no_venue": FeatureSet(title=True, metadata=True),
    "A3_venue_only": FeatureSet(venue=True),
    "B1_title_only": FeatureSet(title=True),
    "B2_title_plus_meta": FeatureSet(title=True, metadata=True),
    "B3_meta_only": FeatureSet(metadata=True),
    "B4_title_venue": FeatureSet(title=True, venue=True),
}

# Ablations use simpler blocks: word terms only, no accent stripping, a categorical year and min_count=3.
ABLATION_BLOCKS = {
    "title": (replace(WORDS, strip_accents=False),),
    "meta": tuple(
        CategoryBlock(column, min_count=3) for column in ("subfield", "topic", "year")
    ),
    "topic": (CategoryBlock("topic", min_count=3),),
    "refs": (REFERENCES,),
    "venue": (replace(VENUE, min_count=3, missing="Unknown"),),
}


def get_feature_blocks(
    name: str, vectors: DataFrame | None = None, **overrides: Any
) -> tuple[Block, ...]:
    """Return the blocks for an entry in :data:`FEATURE_SETS`, with optional :class:`FeatureSet` field overrides."""
    validate_choice("feature set", name, FEATURE_SETS)
    for option in overrides:
        validate_choice(
            "feature option", option, (field.name for field in fields(FeatureSet))
        )
    return replace(FEATURE_SETS[name], **overrides).blocks(vectors)


def get_ablation_blocks(combination: str) -> tuple[Block, ...]:
    """Return the distinct blocks for ``+``-separated :data:`ABLATION_BLOCKS` names, such as ``meta+refs``."""
    names = combination.split("+")
    for name in names:
        validate_choice("block", name, ABLATION_BLOCKS)
    return tuple(
        dict.fromkeys(block for name in names for block in ABLATION_BLOCKS[name])
    )
