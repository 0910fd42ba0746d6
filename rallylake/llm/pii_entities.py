"""PII entity kinds, with their detection patterns and format-preserving surrogate generators."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from rallylake.llm.pii_names import GIVEN_NAME_PATTERN, NAME_PATTERN, NAME_PART_PATTERN

# Name suffixes that indicate gender.
_GENDERED_ENDINGS = "ова ева ина ская ов ев ин ский а я ova eva ska ov ev ski a o ου ος ης ας α η ة".split()

# Characters are replaced within their class. Each entry is (lowercase character pattern, replacement alphabet).
_LETTER_CLASSES = (
    ("[0-9]", "0123456789"),
    ("[aeiou]", "aeiou"),
    ("[à-æè-ïò-öø-ü]", "áäèéíóöúü"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфхш"),
    ("[αάεέηήιίοόυύωώ]", "αεηιου"),
    (r"\p{IsGreek}", "βγδζθκλμνξπρτφχ"),
    (
        r"\p{IsHan}",
        "安波超成春东芳飞峰刚光国海红华辉佳建杰静娟军兰磊丽亮林玲龙梅敏明娜宁平强青涛文霞新秀燕阳英勇宇玉云志",
    ),
    (r"[\p{IsArabic}&&\p{L}]", "بتجحدرزسشصطعفقكلمنهوي"),
    (r"\p{L}", "bcdfghjklmnpqrstvwxz"),
)
_HEX_CLASSES = (("[0-9]", "0123456789"), ("[a-f]", "abcdef"))
_SECRET_CLASSES = (*_LETTER_CLASSES, ("[!#$%&*?@^~]", "!#$%&*?@^~"))

_CASED = r"\p{Lu}\p{Ll}"
_WORD_START = rf"(?<![{_CASED}0-9])"
_NOT_AFTER_DECIMAL_POINT = r"(?<![0-9][.,])"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_KEY_PREFIXES = ("AKIA", "ASIA", "ghp_", "gho_", "ghu_", "ghs_", "ghr_", "sk_live_")
_SECRET_LABEL = r"""(?i:password|passwd|passphrase|secret|token|api[_-]?key)["']? {0,3}[:=] {0,3}+["']?+"""
_CARD_LABEL = r"(?i:card|visa|mastercard|amex)(?i: number| no\.?)?:? "
# Issuer prefixes and card number lengths for the major networks.
_CARD_ISSUER_PATTERN = "^(?:4[0-9]{12}(?:[0-9]{3}){0,2}|(?:2[2-7]|5[1-5])[0-9]{14}|3[0-9]{13,15}|6[0245][0-9]{14,17})$"


@dataclass(frozen=True)
class EntityKind:
    """A PII kind: a ``prefix`` to preserve and a ``value`` to replace, between ``before`` and ``after`` lookarounds.

    ``spelling`` selects how mentions are normalised to an entity: ``digits`` keeps only digits and uppercase letters,
    ``case`` ignores case, ``name`` title-cases all-caps names, and ``exact`` leaves the value unchanged. ``surrogate``
    generates a replacement from an entity and a secret seed. ``confirmed`` validates the entity and its prefix when a
    pattern match alone is not sufficient.
    """

    name: str
    value: str
    surrogate: Callable[[Column, Column], Column] | None
    spelling: str = "exact"
    prefix: str = ""
    before: str = ""
    after: str = "(?![0-9])"
    confirmed: Callable[[Column, Column], Column] | None = None

    @property
    def mention(self) -> str:
        return f"(?:{self.prefix})(?:{self.value})"


def scramble(
    value: Column, seed: Column, classes: tuple[tuple[str, str], ...] = _LETTER_CLASSES
) -> Column:
    """Replace characters within their class (digit, script, vowel or consonant), preserving case. Others are kept."""

    def replace_char(char: Column, index: Column) -> Column:
        lower = F.lower(char)
        position_hash = F.xxhash64(seed, index)
        candidates = [
            F.when(
                lower.rlike(pattern),
                F.substr(
                    F.lit(alphabet),
                    F.pmod(position_hash, F.lit(len(alphabet))) + 1,
                    F.lit(1),
                ),
            )
            for pattern, alphabet in classes
        ]
        replacement = F.coalesce(*candidates, char)
        return F.when(char == lower, replacement).otherwise(F.upper(replacement))

    return F.array_join(F.transform(F.split(value, ""), replace_char), "")


def _make_suffix_preserving_scrambler(
    suffix_pattern: str,
) -> Callable[[Column, Column], Column]:
    def scramble_stem(value: Column, seed: Column) -> Column:
        parts = [
            F.regexp_extract(value, f"^(.{{2,}}?)({suffix_pattern})?$", group)
            for group in (1, 2)
        ]
        return F.concat(scramble(parts[0], seed), parts[1])

    return scramble_stem


def _code_surrogate(value: Column, seed: Column) -> Column:
    is_hex = value.rlike("^[0-9A-Fa-f:-]+$")
    return F.when(is_hex, scramble(value, seed, _HEX_CLASSES)).otherwise(
        scramble(value, seed, _SECRET_CLASSES)
    )


def _ip_address_surrogate(value: Column, seed: Column) -> Column:
    def replace_octet(octet: Column, index: Column) -> Column:
        min_value, range_size = (
            F.element_at(F.lit(by_length), F.length(octet))
            for by_length in ([1, 10, 100], [9, 90, 155])
        )
        return (min_value + F.pmod(F.xxhash64(seed, index), range_size)).cast("string")

    return F.array_join(F.transform(F.split(value, r"\."), replace_octet), ".")


def _card_number_surrogate(value: Column, seed: Column) -> Column:
    """Scramble a card number, preserving the first digit (the network) and recomputing the Luhn check digit."""
    payload = F.concat(
        F.left(value, F.lit(1)),
        scramble(F.substr(value, F.lit(2), F.length(value) - 2), seed),
    )
    return F.concat(payload, _luhn_check_digit(payload))


def _luhn_check_digit(payload: Column) -> Column:
    weighted_digits = F.transform(
        F.split(F.reverse(payload), ""),
        lambda digit, index: digit.cast("int") * (2 - index % 2),
    )
    total = F.aggregate(
        weighted_digits,
        F.lit(0),
        lambda acc, term: acc + F.when(term > 9, term - 9).otherwise(term),
    )
    return F.pmod(-total, F.lit(10)).cast("string")


def _is_card(digits: Column, prefix: Column) -> Column:
    is_luhn_valid = digits.endswith(
        _luhn_check_digit(F.left(digits, F.length(digits) - 1))
    )
    return (prefix != "") | (digits.rlike(_CARD_ISSUER_PATTERN) & is_luhn_valid)


def _iban_surrogate(value: Column, seed: Column) -> Column:
    """Scramble an IBAN, preserving the country code and recomputing the check digits."""
    return _build_iban(
        F.left(value, F.lit(2)), scramble(F.substr(value, F.lit(5)), seed)
    )


def _is_iban(value: Column, prefix: Column) -> Column:
    return value == _build_iban(F.left(value, F.lit(2)), F.substr(value, F.lit(5)))


def _build_iban(country: Column, account: Column) -> Column:
    numbers = F.transform(
        F.split(F.concat(account, country, F.lit("00")), ""),
        lambda char: F.conv(char, 36, 10),
    )
    remainder = F.aggregate(
        numbers, F.lit(0), lambda acc, number: F.concat(acc, number).cast("int") % 97
    )
    return F.concat(country, F.lpad(98 - remainder, 2, "0"), account)


def _is_secret(value: Column, prefix: Column) -> Column:
    """Check that a match looks like a credential, since "secret:" and "token:" also precede ordinary words in prose."""
    return value.rlike(r"\p{L}|[0-9]") & (
        prefix.rlike("(?i)^pass|[=\"']") | value.rlike("[0-9]")
    )


# If two kinds match at the same position, the one listed first takes precedence.
PATTERN_KINDS = (
    EntityKind(
        "email",
        rf"(?:[{_CASED}0-9][{_CASED}0-9._%+-]{{0,63}}+|\p{{IsHan}}{{1,4}}+|[\p{{Lo}}\p{{M}}&&\P{{IsHan}}]{{1,64}}+)"
        rf"@(?:[{_CASED}0-9-]{{1,63}}\.){{1,8}}[{_CASED}]{{2,24}}",
        _make_suffix_preserving_scrambler(r"\.[^.]+"),
        "case",
        after="",
    ),
    EntityKind(
        "access_key",
        "[A-Za-z0-9]{16,}+",
        scramble,
        prefix="|".join(_KEY_PREFIXES),
        after="",
    ),
    EntityKind(
        "secret",
        r"""(?<=")[^"\r\n]++|(?<=')[^'\r\n]++|(?<!["'])\S{3,}[^\s.,;:)"']""",
        _code_surrogate,
        prefix=_SECRET_LABEL,
        after="",
        confirmed=_is_secret,
    ),
    EntityKind(
        "ipv4",
        rf"{_OCTET}(?:\.{_OCTET}){{3}}",
        _ip_address_surrogate,
        before=r"(?<![0-9]\.)",
        after=r"(?!\.?[0-9])",
    ),
    EntityKind(
        "ipv6",
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}|(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}}",
        _code_surrogate,
        "case",
        after="(?![0-9A-Za-z])",
        confirmed=lambda address, _: address.rlike("[0-9].*::")
        & address.rlike("[0-9a-f]{3}"),
    ),
    EntityKind(
        "iban",
        "[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]{0,3}[0-9])[A-Z0-9]{4}){1,7}(?: ?[A-Z0-9]{0,2}[0-9])?",
        _iban_surrogate,
        "digits",
        after="(?![0-9A-Za-z])",
        confirmed=_is_iban,
    ),
    EntityKind(
        "card",
        r"[0-9]{13,19}|[0-9]{4}(?:[ -][0-9]{4}){3}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{5}",
        _card_number_surrogate,
        "digits",
        prefix=f"(?:{_CARD_LABEL})?",
        before=_NOT_AFTER_DECIMAL_POINT,
        after="(?![A-Za-z]{0,8}[0-9])",
        confirmed=_is_card,
    ),
    EntityKind("social_security", "[0-9]{3}-[0-9]{2}-[0-9]{4}", scramble, "digits"),
    EntityKind(
        "phone",
        r"(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}|(?<=\+1)[0-9]{10}",
        scramble,
        "digits",
        prefix=r"(?:\+1[ .-]?)?",
    ),
    EntityKind(
        "foreign_phone",
        "(?:[ .()-]{0,2}[0-9]){7,13}",
        scramble,
        "digits",
        prefix=r"\+(?:[17]|[2-9][0-9])",
    ),
    EntityKind(
        "national_phone",
        "(?=[1-9][0-9]{0,3} )(?:[0-9] ?){8,9}[0-9]",
        scramble,
        "digits",
        prefix="0",
        before="(?<![0-9][ .,:-])",
        after="(?! ?[0-9])",
    ),
)
# These are matched only in texts where they appear as part of a detected name.
NAME_KINDS = (
    EntityKind("given_name", GIVEN_NAME_PATTERN, None, "name"),
    EntityKind(
        "family_name",
        NAME_PART_PATTERN,
        _make_suffix_preserving_scrambler("|".join(_GENDERED_ENDINGS)),
        "name",
    ),
)
ENTITY_KINDS = PATTERN_KINDS + NAME_KINDS


def build_mention_pattern(also: str = "") -> str:
    """Build a regex matching mentions of every kind except names. ``also`` is inserted after the last alternative."""
    return f"{_WORD_START}(?:{'|'.join(kind.before + kind.mention + kind.after for kind in PATTERN_KINDS)}{also})"


def may_contain_pii(text: Column) -> Column:
    """Return whether a text may contain PII (never null). A cheap prefilter lets most texts skip the mention regex."""
    passes_prefilter = text.rlike("[0-9@:=]")
    for prefix in _KEY_PREFIXES:
        passes_prefilter |= text.contains(prefix)
    return F.when(
        (passes_prefilter & text.rlike(build_mention_pattern()))
        | text.rlike(NAME_PATTERN),
        True,
    ).otherwise(False)
