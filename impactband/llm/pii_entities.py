"""PII entity types: detection patterns, canonicalisation and surrogate generation.

All transformations are Spark column expressions. Regex quantifiers are bounded or possessive to keep matching
linear in the length of the text.
"""

import hashlib
import hmac
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    concat,
    element_at,
    left,
    length,
    lit,
    overlay,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    reverse,
    sha2,
    split,
    str_to_map,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from impactband.functions.binding import bind
from impactband.llm.pii_words import ALPHABETS, SURNAME_ENDINGS, TITLES

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}+"
_CAPITALISED = r"\p{Lu}\p{Ll}{1,30}+"
NAME = rf"(?:Mac|Mc|O')?{_CAPITALISED}(?:-{_CAPITALISED})?"
_SURNAME_ENDING = f"(?<=..)(?:{'|'.join(SURNAME_ENDINGS)})$"
_SECRET_LABEL = (
    """(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)["']? ?"""
)
_UNQUOTED = r"""(?=[^\s"'\p{L}\p{N}]{0,64}+[\p{L}\p{N}])[^\s"']{6,}+"""
_HAS_DIGIT = r"""(?=[^\s"'\d]{0,64}+\d)"""


@dataclass(frozen=True)
class EntityType:
    """One format of a PII entity type. A mention matches ``lead`` then ``value``, between ``before`` and ``after``.

    Only the value is replaced. ``canonical`` normalises it to the form shared by all mentions of the entity, or to null
    for a false positive. ``surrogate`` generates a replacement from the canonical form, its scrambled characters and a
    seed. ``written_like`` formats that replacement to match a given value.
    """

    name: str
    value: str
    lead: str = ""
    before: str = ""
    after: str = WORD_END
    canonical: Callable[[Column], Column] = lambda value: value
    surrogate: Callable[[Column, Column, Column], Column] = (
        lambda canonical, scrambled, seed: scrambled
    )
    written_like: Callable[[Column, Column], Column] = (
        lambda value, surrogate: surrogate
    )


def entity_types(
    key: bytes, given_names: Mapping[tuple[str, str], Sequence[str]]
) -> list[EntityType]:
    """Return all entity types in match priority order."""
    numeric_kwargs = {
        "canonical": _extract_digits,
        "surrogate": _preserve_first_digit,
        "written_like": _apply_digit_format,
    }
    case_kwargs = {"canonical": F.lower, "written_like": _match_case}
    given_name_pattern = (
        "|".join(rf"\Q{name}\E" for names in given_names.values() for name in names)
        or "(?!)"
    )
    return [
        EntityType("secret", _UNQUOTED, lead=_SECRET_LABEL + """= ?["']?""", after=""),
        # Colons also appear in prose, so require a digit to limit false positives.
        EntityType(
            "secret",
            _HAS_DIGIT + _UNQUOTED,
            lead=_SECRET_LABEL + """: ?["']?""",
            after="",
        ),
        EntityType("secret", "[A-Z0-9]{16}", lead="AKIA|ASIA", after=""),
        EntityType(
            "secret", "[A-Za-z0-9_-]{20,}+", lead="gh[opsu]_|sk-|sk_live_|xox[abp]-"
        ),
        EntityType(
            "secret",
            r"[A-Za-z0-9+/=\r\n]{32,}+",
            lead="BEGIN [A-Z ]{0,12}PRIVATE KEY-----",
            after="",
        ),
        EntityType(
            "email",
            r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
            after="",
            surrogate=_preserve_top_level_domain,
            **case_kwargs,
        ),
        EntityType(
            "ipv4",
            rf"{_OCTET}(?:\.{_OCTET}){{3}}",
            before=r"(?=\d)(?<!\d\.)",
            after=r"(?!\.?\d)",
            surrogate=_generate_ipv4_address,
        ),
        EntityType(
            "ipv6",
            rf"(?=[0-9A-Fa-f]{{4}}:)(?:(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})",
            **case_kwargs,
        ),
        EntityType(
            "card",
            r"[2-6]\d{12,18}|[2-6]\d{3}(?:[ -]\d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{4,5}",
            after=r"(?!\d)",
            **numeric_kwargs
            | {
                "canonical": _extract_valid_card_digits,
                "surrogate": _generate_card_number,
            },
        ),
        EntityType("national_id", r"\d{3}-\d{2}-\d{4}", **numeric_kwargs),
        EntityType(
            "phone",
            r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}",
            r"(?:\+?1[ .-]?)?",
            after=r"(?!\d)",
            **numeric_kwargs,
        ),
        EntityType(
            "phone",
            r"(?:[ .-]?\(?\d\)?){6,11}[ .-]?\d",
            r"\+(?:1|7|[2-9]\d)",
            after=r"(?!\d)",
            **numeric_kwargs,
        ),
        EntityType(
            "given_name",
            given_name_pattern,
            before=f"(?={_CAPITALISED} {NAME}{WORD_END})",
            surrogate=_build_given_name_replacer(key, given_names),
        ),
        EntityType(
            "surname",
            NAME,
            before=rf"(?=\p{{Lu}})(?:{_build_lookbehind('|'.join(TITLES), '[.]? ')}|(?<=\p{{Ll}} ){_build_lookbehind(given_name_pattern, ' ')})",
            canonical=lambda value: regexp_replace(value, _SURNAME_ENDING, ""),
            written_like=lambda value, stem: concat(
                stem, regexp_extract(value, _SURNAME_ENDING, 0)
            ),
        ),
    ]


def _build_lookbehind(words: str, separator: str) -> str:
    return f"(?<={WORD_START}(?:{words}){separator})"


def keyed_seed(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA-256 of ``message``."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return sha2(
        concat(outer_key, unhex(sha2(concat(inner_key, message.cast("binary")), 256))),
        256,
    )


def scramble(value: Column, seed: Column) -> Column:
    """Pseudorandomly replace letters and digits, preserving script, case and character class. Hex values stay hex."""

    def replace_all(is_hexadecimal: Column) -> Column:
        def replace_character(character: Column, index: Column) -> Column:
            lower = F.lower(character)
            alphabet = when(is_hexadecimal & lower.between("a", "f"), "abcdef")
            for char_class, replacements in ALPHABETS.items():
                alphabet = alphabet.when(lower.rlike(char_class), replacements)
            sampled_char = bind(
                alphabet,
                lambda choices: substring(
                    choices, _seeded_random_int(seed, index, length(choices)) + 1, 1
                ),
            )
            return bind(
                sampled_char,
                lambda new_char: coalesce(
                    when(lower != character, upper(new_char)), new_char, character
                ),
            )

        return _map_characters(value, replace_character)

    return bind(value.rlike(r"^(?=.*\d)[0-9A-Fa-f:-]++$"), replace_all)


def _seeded_random_int(seed: Column, index: Column, n_choices: Column) -> Column:
    return pmod(
        xxhash64(sha2(concat(seed, index.cast("string")), 256)), n_choices
    ).cast("int")


def _map_characters(value: Column, func: Callable[[Column, Column], Column]) -> Column:
    return array_join(transform(split(value, ""), func), "")


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, r"\D", "")


def _apply_digit_format(value: Column, digits: Column) -> Column:
    def replace_digit(character: Column, index: Column) -> Column:
        digit_position = regexp_count(left(value, index + 1), lit(r"\d"))
        return when(
            character.between("0", "9"), substring(digits, digit_position, 1)
        ).otherwise(character)

    return _map_characters(value, replace_digit)


def _match_case(value: Column, lower_case: Column) -> Column:
    def restore_case(character: Column, index: Column) -> Column:
        return when(
            substring(value, index + 1, 1).rlike(r"\p{Lu}"), upper(character)
        ).otherwise(character)

    return _map_characters(lower_case, restore_case)


def _preserve_first_digit(digits: Column, scrambled: Column, seed: Column) -> Column:
    """Keep the original first digit, which indicates the card network or trunk prefix and is not identifying."""
    return overlay(scrambled, left(digits, lit(1)), 1)


def _luhn_remainder(digits: Column) -> Column:
    def apply_weight(digit: Column, index: Column) -> Column:
        return (
            when(index % 2 == 1, translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    return (
        aggregate(
            transform(split(reverse(digits), ""), apply_weight),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
    )


def _extract_valid_card_digits(value: Column) -> Column:
    return when(_luhn_remainder(_extract_digits(value)) == 0, _extract_digits(value))


def _generate_card_number(digits: Column, scrambled: Column, seed: Column) -> Column:
    payload = left(_preserve_first_digit(digits, scrambled, seed), length(digits) - 1)
    return concat(
        payload,
        pmod(-_luhn_remainder(concat(payload, lit("0"))), lit(10)).cast("string"),
    )


def _preserve_top_level_domain(
    address: Column, scrambled: Column, seed: Column
) -> Column:
    return concat(
        regexp_replace(scrambled, r"[^.]++$", ""), substring_index(address, ".", -1)
    )


def _generate_ipv4_address(address: Column, scrambled: Column, seed: Column) -> Column:
    def generate_same_width_octet(octet: Column, index: Column) -> Column:
        min_value, n_choices = (
            element_at(lit(by_width), length(octet))
            for by_width in ([0, 10, 100], [10, 90, 156])
        )
        return (min_value + _seeded_random_int(seed, index, n_choices)).cast("string")

    return array_join(transform(split(address, "[.]"), generate_same_width_octet), ".")


def _build_given_name_replacer(
    key: bytes, given_names: Mapping[tuple[str, str], Sequence[str]]
) -> Callable[[Column, Column, Column], Column]:
    """Sort each list by HMAC and map each name to the next, wrapping around, so no two names share a surrogate."""
    successors = {}
    for names in given_names.values():
        shuffled_names = sorted(
            set(names), key=lambda name: hmac.digest(key, name.encode(), "sha256")
        )
        if len(shuffled_names) < 2 or not successors.keys().isdisjoint(shuffled_names):
            raise ValueError(
                "each list of given names needs at least two, and no name may be in two lists"
            )
        successors |= zip(shuffled_names, shuffled_names[1:] + shuffled_names[:1])
    pairs = ",".join(f"{name}:{successor}" for name, successor in successors.items())
    return lambda name, scrambled, seed: str_to_map(lit(pairs))[name]
