"""Detection patterns, normalization rules and surrogate generators for each kind of PII."""

from collections.abc import Callable
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column
from pyspark.sql import functions as F

from signalyard.llm.pii import names

# Most words are lowercase and followed by more prose. No PII mention starts that way, so skip all patterns for them.
_PLAIN_WORD = r"\p{Ll}++(?: \p{Ll}|[,.] )"
# A mention cannot start or end mid-word. Caseless scripts count as boundaries, since they often omit spaces.
START_BOUNDARY = rf"(?<![\p{{LC}}\d])(?!{_PLAIN_WORD})"
END_BOUNDARY = r"(?![\p{LC}\d])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"


def _random(seed: Column, index: Column | int, upper_bound: Column | int) -> Column:
    return F.pmod(F.xxhash64(seed, F.lit(index)), F.lit(upper_bound)).cast("int")


def _random_char(seed: Column, index: Column, alphabet: Column) -> Column:
    return F.substr(alphabet, _random(seed, index, F.length(alphabet)) + 1, F.lit(1))


def _alphabet_for_position(sample: Column, index: Column) -> Column:
    """Return the consonants of the sample's script for an even index, or its vowels for an odd index."""
    by_script = {
        script: F.get(F.lit(list(letters)), index % 2)
        for script, letters in names.LETTERS.items()
    }
    latin = by_script.pop("Latin")
    return F.coalesce(
        *(
            F.when(sample.rlike(rf"\p{{Is{script}}}"), alphabet)
            for script, alphabet in by_script.items()
        ),
        latin,
    )


def _generate_same_format(value: Column, seed: Column) -> Column:
    """Randomize digits and letters, preserving format, script and case. Hexadecimal values remain hexadecimal."""

    def randomize_char(character: Column, index: Column) -> Column:
        letters = F.when(value.rlike(rf"^(?=.*\d){_HEX}+$"), "abcdef").otherwise(
            _alphabet_for_position(character, index)
        )
        return (
            F.when(character.rlike(r"\d"), _random_char(seed, index, F.lit(digits)))
            .when(
                character.rlike(r"\p{Lu}"), F.upper(_random_char(seed, index, letters))
            )
            .when(character.rlike(r"\p{L}"), _random_char(seed, index, letters))
            .otherwise(character)
        )

    return F.array_join(F.transform(F.split(value, ""), randomize_char), "")


def _generate_email(address: Column, seed: Column) -> Column:
    """Generate an email address under the reserved example.org domain, so it cannot belong to a real person."""
    return F.concat(
        _generate_same_format(F.regexp_extract(address, r"^.*@[^.]*", 0), seed),
        F.lit(".example.org"),
    )


def _generate_card_number(number: Column, seed: Column) -> Column:
    """Generate a card number with the same leading network digit and a valid Luhn check digit."""
    payload = F.concat(
        F.left(number, F.lit(1)),
        _generate_same_format(F.substr(number, F.lit(3)), seed),
    )

    def apply_luhn_weight(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 0, F.translate(digit, digits, "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(payload), ""), apply_luhn_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(payload, F.pmod(-total, F.lit(10)))


def _generate_iban(account: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = F.left(account, F.lit(2))
    bban = _generate_same_format(F.substr(account, F.lit(5)), seed)

    def update_mod97(remainder: Column, character: Column) -> Column:
        return F.concat(remainder, F.conv(character, 36, 10)).cast("int") % 97

    remainder = F.aggregate(
        F.split(F.concat(bban, country, F.lit("00")), ""), F.lit(0), update_mod97
    )
    return F.concat(country, F.lpad((98 - remainder).cast("string"), 2, "0"), bban)


def _generate_phone_or_ssn(number: Column, seed: Column) -> Column:
    """Generate a number with a leading digit from 2 to 8, which is valid for both area codes and SSNs."""
    return F.concat(
        2 + _random(seed, -1, 7),
        _generate_same_format(F.substr(number, F.lit(2)), seed),
    )


def _generate_ipv4(address: Column, seed: Column) -> Column:
    """Generate a unicast IPv4 address."""
    return F.concat_ws(
        ".",
        1 + _random(seed, 0, 223),
        *(_random(seed, index, 256) for index in (1, 2, 3)),
    )


def _generate_surname(surname: Column, seed: Column) -> Column:
    """Generate two open syllables, plus one per space from ``_pad_with_leading_spaces``, and a common ending."""
    indices = F.sequence(
        F.lit(0), 3 + 2 * (F.length(surname) - F.length(F.ltrim(surname)))
    )
    stem = F.array_join(
        F.transform(
            indices,
            lambda index: _random_char(
                seed, index, _alphabet_for_position(surname, index)
            ),
        ),
        "",
    )
    return F.concat(stem, names.choose_surname_ending(surname, F.xxhash64(seed)))


def _pad_with_last_char(value: Column, extra: Column) -> Column:
    return F.concat(value, F.repeat(F.right(value, F.lit(1)), extra))


def _pad_with_first_char(value: Column, extra: Column) -> Column:
    return F.concat(F.repeat(F.left(value, F.lit(1)), extra), value)


def _pad_with_leading_spaces(value: Column, extra: Column) -> Column:
    return F.concat(F.repeat(F.lit(" "), extra), value)


def _strip_formatting(value: Column) -> Column:
    return F.lower(F.regexp_replace(value, r"\P{Alnum}", ""))


def _match_case(surrogate: Column, value: Column) -> Column:
    return F.when(value.rlike(r"^\P{Ll}*\p{Lu}\P{Ll}*$"), F.upper(surrogate)).otherwise(
        surrogate
    )


def _match_formatting(surrogate: Column, value: Column) -> Column:
    separators = F.split(value, r"\p{Alnum}")
    characters = F.split(_match_case(surrogate, value), "")
    return F.array_join(
        F.zip_with(
            separators, characters, lambda sep, char: F.concat_ws("", sep, char)
        ),
        "",
    )


@dataclass(frozen=True)
class PiiKind:
    """Detection and replacement rules for one kind of PII.

    Attributes:
        value: Java regex matching the value.
        lead: Regex matching a prefix that is preserved, such as a country code or a config key.
        identity: Normalizes a value to the canonical form shared by all its formatting variants.
        draw: Generates a surrogate, also in canonical form, from a normalized value and a seed.
        spell: Formats a surrogate to match the original value.
        widen: Pads a normalized value so that ``draw`` lengthens the surrogate by the given number of steps.
    """

    value: str
    lead: str = ""
    identity: Callable[[Column], Column] = _strip_formatting
    draw: Callable[[Column, Column], Column] = _generate_same_format
    spell: Callable[[Column, Column], Column] = _match_formatting
    widen: Callable[[Column, Column], Column] = _pad_with_last_char


_NO_NORMALIZATION = {
    "identity": lambda value: value,
    "spell": lambda surrogate, value: surrogate,
}

# Order matters: if several patterns match at the same position, the first takes precedence.
PATTERN_KINDS = {
    "email": PiiKind(
        r"[\p{LC}\d][\p{LC}\d._%+'-]{0,63}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
        identity=F.lower,
        draw=_generate_email,
        spell=_match_case,
        widen=_pad_with_first_char,
    ),
    "password": PiiKind(
        r"""(?=[^\s"',;|<>]{0,99}\d)[^\s"',;|<>]{5,999}\p{Alnum}""",
        lead=r"""(?i:(?:passw(?:or)?d|pwd|secret|token|(?:api|access|secret)[_-]?key)["']? {0,3}[:=] {0,3}["']?)""",
        **_NO_NORMALIZATION,
    ),
    "access_key": PiiKind(
        r"[\w-]{15,999}\p{Alnum}",
        lead="A[KS]IA|gh[pousr]_|sk-|sk_live_|xox[abpr]-",
        **_NO_NORMALIZATION,
    ),
    "iban": PiiKind(
        r"[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?", draw=_generate_iban
    ),
    "card": PiiKind(
        r"(?<!\d\.)\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}",
        draw=_generate_card_number,
    ),
    "ssn": PiiKind(r"\d{3}-\d{2}-\d{4}", draw=_generate_phone_or_ssn),
    "ipv4": PiiKind(
        rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
        draw=_generate_ipv4,
        **_NO_NORMALIZATION,
    ),
    "ipv6": PiiKind(
        rf"{_HEX}{{4}}(?:(?::{_HEX}{{1,4}}){{7}}|(?::{_HEX}{{1,4}}){{0,5}}:(?::{_HEX}{{1,4}}){{1,6}})"
    ),
    "mac_address": PiiKind(rf"{_HEX}{{2}}(?::{_HEX}{{2}}){{5}}"),
    "phone": PiiKind(
        r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[.-]\d{4}|(?<=\+\d{1,3}[ .-]?)\(?\d{1,4}\)?(?:[ .-]?\d){6,9}",
        lead=r"(?=[+(\d])(?:\+\d{1,3}[ .-]|\+(?:[17]|\d\d))?",
        draw=_generate_phone_or_ssn,
    ),
}

# Kinds for the individual words of a person's name. Given names come from a fixed list and need no generator.
SURNAME, GIVEN_NAME = "surname", "given_name"
GENERATED_KINDS = PATTERN_KINDS | {
    SURNAME: PiiKind(
        ".*",
        identity=names.masculine_form,
        draw=_generate_surname,
        spell=names.inflected_like,
        widen=_pad_with_leading_spaces,
    )
}
