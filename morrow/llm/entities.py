"""PII entity types, with detection, normalization and format-preserving surrogate generation.

Each mention is normalized to a canonical *value* shared by all variants of the same entity. The
value is then reduced to a *shape*, the format information that is all its surrogate preserves.
"""

import ipaddress
import string
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from morrow.llm import names

# After this many attempts, assume the format has too few distinct values and widen it if possible.
_ATTEMPTS_BEFORE_WIDENING = 4


class Mention(NamedTuple):
    start: int
    end: int
    kind: str
    value: str
    shape: str


class EntityType:
    """Base PII entity type. By default, an uppercase alphanumeric code with separators ignored.

    Attributes:
        pattern: Regex that matches mentions of this type.
        hint: A cheaper RE2 prefilter that must match every text containing a mention.
    """

    name: str
    pattern: str
    hint: str

    def find(self, text: str) -> Iterator[Mention]:
        for match in regex.finditer(self.pattern, text):
            if value := self.value(match[0]):
                yield Mention(*match.span(), self.name, value, self.shape(value))

    def value(self, mention: str) -> str | None:
        """Return the canonical value of `mention`, or None if it is not a valid entity."""
        return "".join(filter(str.isalnum, mention))

    def shape(self, value: str) -> str:
        return "".join("9" if char.isdigit() else "A" for char in value)

    def invent(self, shape: str, rng: Random, attempt: int) -> str:
        """Generate a random surrogate value with the given shape."""
        alphabets = {"9": string.digits, "A": string.ascii_uppercase}
        return "".join(rng.choice(alphabets[placeholder]) for placeholder in shape)

    def fits(self, value: str, shape: str) -> bool:
        """Return whether a generated value still matches `shape`, i.e. was not widened."""
        return self.shape(value) == shape

    def render(self, value: str, mention: str) -> str:
        """Format `value` like `mention`, preserving the mention's separators and any prefix."""
        output, remaining = list(mention), list(value)
        positions = [pos for pos, char in enumerate(mention) if char.isalnum()]
        positions = positions[-len(self.value(mention)) :]
        for pos in reversed(positions):
            output[pos] = remaining.pop()
        output[positions[0]] = "".join(remaining) + output[positions[0]]
        return "".join(output)


class PaymentCard(EntityType):
    """A valid payment card number, or any 16 consecutive digits, as mistyped numbers are still PII.

    The surrogate preserves the first digit and passes the Luhn check.
    """

    name = "card"
    pattern = (
        r"(?<![\w+]|[0-9][.-])(?:[0-9]{13,19}"
        r"|[0-9]{4}([ -])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{4,5}))(?!\w)"
    )
    hint = r"[0-9]{4}[ -]?[0-9]{4}"

    def value(self, mention):
        digits = super().value(mention)
        is_valid = digits[0] in "23456" and digits[-1] == _luhn_check_digit(digits[:-1])
        return digits if is_valid or len(mention) == len(digits) == 16 else None

    def shape(self, value):
        return value[0] + super().shape(value[2:])

    def invent(self, shape, rng, attempt):
        payload = shape[0] + super().invent(shape[1:], rng, attempt)
        return payload + _luhn_check_digit(payload)


class BankAccount(EntityType):
    """An IBAN. The surrogate preserves the country code and has valid check digits."""

    name = "iban"
    pattern = r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    hint = r"[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}"

    def find(self, text):
        for match in regex.finditer(self.pattern, text, overlapped=True):
            # Trailing text such as "EUR" can match as extra groups; trim until the checksum passes.
            mention = match[0]
            while mention and not self.value(mention):
                mention = mention.rpartition(" ")[0]
            if value := self.value(mention):
                start = match.start()
                yield Mention(
                    start, start + len(mention), self.name, value, self.shape(value)
                )

    def value(self, mention):
        iban = super().value(mention)
        return (
            iban
            if len(iban) >= 15 and iban == _build_iban(iban[:2], iban[4:])
            else None
        )

    def shape(self, value):
        return value[:2] + super().shape(value[4:])

    def invent(self, shape, rng, attempt):
        return _build_iban(shape[:2], super().invent(shape[2:], rng, attempt))


class SocialSecurityNumber(EntityType):
    name = "ssn"
    pattern = (
        r"(?<![\w-])(?!000|666)[0-8][0-9]{2}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![\w-])"
    )
    hint = r"[0-9]{3}-[0-9]{2}-[0-9]{4}"

    def invent(self, shape, rng, attempt):
        return (
            f"{rng.randint(1, 665):03}{rng.randint(1, 99):02}{rng.randint(1, 9999):04}"
        )


class Phone(EntityType):
    """An international or North American phone number, or any number after a keyword like "phone".

    The country code and leading zeros are preserved in the text but excluded from the canonical
    value, so national and international formats resolve to the same entity.
    """

    name = "phone"
    _CUE = r"(?i:t[eé]l|(?:t[eé]l[eé])?phone|tel[eé]fono?|mobile?|fax|call)\.?:? "
    pattern = (
        r"(?<![\w+])(?:(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}"
        r"|\+[0-9]{1,3}(?:[ .-]?(?:\([0-9]{1,4}\)|[0-9]{1,4})){2,6}"
        rf"|(?=[(0-9])(?<=\b{_CUE})"
        r"(?![0-9]{4}-[0-9]{2}-[0-9]{2}\b)"
        r"(?:\([0-9]{1,5}\) ?)?[0-9]++(?:[ ./-][0-9]++){0,4})(?!\w)"
    )
    hint = rf"\+[0-9]|[0-9]{{3}}[.-][0-9]{{4}}|{_CUE}[(0-9]"

    def value(self, mention):
        national_number = regex.sub(
            r"^\+(?:[0-9]{1,3}(?![0-9])|[17]|[0-9]{2})", "", mention
        )
        digits = super().value(national_number).lstrip("0")
        return digits if 7 <= len(digits) <= 14 else None

    def invent(self, shape, rng, attempt):
        suffix_shape = shape[1:] + "9" * (attempt // _ATTEMPTS_BEFORE_WIDENING)
        return rng.choice("23456789") + super().invent(suffix_shape, rng, attempt)


class IPv4Address(EntityType):
    """An IPv4 address. The surrogate preserves each octet's digit count unless it is widened."""

    name = "ipv4"
    pattern = r"(?<!\w|[0-9]\.)(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9])"
    hint = r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]"

    def value(self, mention):
        octets = [int(octet) for octet in mention.split(".")]
        return ".".join(map(str, octets)) if max(octets) < 256 else None

    def shape(self, value):
        return "".join(str(len(octet)) for octet in value.split("."))

    def invent(self, shape, rng, attempt):
        by_width = {"1": range(10), "2": range(10, 100), "3": range(100, 256)}
        ranges = (
            by_width[width] if attempt < _ATTEMPTS_BEFORE_WIDENING else range(256)
            for width in shape
        )
        return ".".join(str(rng.choice(octet_range)) for octet_range in ranges)

    def render(self, value, mention):
        return value


class IPv6Address(EntityType):
    name = "ipv6"
    pattern = r"(?i)(?<![\w:])[0-9a-f]{4}(?:::?[0-9a-f]{1,4}){2,7}(?!:?\w)"
    hint = r"(?i)[0-9a-f]{4}::?[0-9a-f]{1,4}:"

    def value(self, mention):
        try:
            return ipaddress.IPv6Address(mention).compressed
        except ValueError:
            return None

    def shape(self, value):
        return regex.sub(r"\w", "f", value)

    def invent(self, shape, rng, attempt):
        shape = shape if attempt < _ATTEMPTS_BEFORE_WIDENING else ":".join(["ffff"] * 8)
        return "".join(
            rng.choice("123456789abcdef") if char == "f" else char for char in shape
        )

    def render(self, value, mention):
        address = ipaddress.IPv6Address(value)
        formatted = address.exploded if len(mention) == len(address.exploded) else value
        return formatted.upper() if mention.isupper() else formatted


class MacAddress(EntityType):
    """The MAC address of a device."""

    name = "mac"
    pattern = (
        r"(?i)\b(?=[0-9a-f]{2}([:-]))(?<!\b[0-9a-f]{2}[:-])"
        r"(?:[0-9a-f]{2}\1){5}[0-9a-f]{2}(?!\1?\w)"
    )
    hint = r"(?i)(?:[0-9a-f]{2}[:-]){5}"

    def value(self, mention):
        return super().value(mention).lower()

    def shape(self, value):
        return "f" * len(value)

    def invent(self, shape, rng, attempt):
        return rng.randbytes(len(shape) // 2).hex()

    def render(self, value, mention):
        return super().render(value.upper() if mention.isupper() else value, mention)


class StreetAddress(EntityType):
    """A house number and street name in English, French, German or Spanish format.

    The street type is preserved in the text but excluded from the canonical value, so "St" and
    "Street" resolve to the same entity.
    """

    name = "street"
    _NUMBER = r"(?P<number>[1-9][0-9]{0,4})"
    _WORD = r"\p{Lu}\p{Ll}{1,30}(?:-\p{Lu}\p{Ll}{1,30}){0,2}"
    _NAME = rf"(?P<name>{_WORD}(?: {_WORD}){{0,2}})"
    _OF = "(?:(?:de la|del|des|de|du) )?"
    # Street types by language.
    _ENGLISH = " (?:Street|St|Avenue|Ave|Road|Rd|Lane|Boulevard|Blvd)"
    _FRENCH = ",? (?:rue|avenue|boulevard) "
    _GERMAN = "(?:(?:s|[ -]S)tra(?:ß|ss)e|gasse|allee) "
    _SPANISH = "(?:Calle|Avenida) "
    pattern = (
        rf"\b(?:(?<!\b[Ii]n |[0-9][.,:]){_NUMBER} {_NAME}{_ENGLISH}|{_NUMBER}{_FRENCH}{_OF}{_NAME}"
        rf"|(?P<name>{_WORD}){_GERMAN}{_NUMBER}[a-z]?|{_SPANISH}{_OF}{_NAME},? {_NUMBER})\b"
    )
    hint = rf"{_ENGLISH}\b|[0-9]{_FRENCH}|{_GERMAN}[0-9]|{_SPANISH}"

    def value(self, mention):
        return regex.fullmatch(self.pattern, mention).expandf("{number} {name}").lower()

    def shape(self, value):
        return _to_mask(value)

    def invent(self, shape, rng, attempt):
        suffix_shape = shape[1:] + shape[-1] * (attempt // _ATTEMPTS_BEFORE_WIDENING)
        return rng.choice("123456789") + _fill_mask(suffix_shape, rng)

    def render(self, value, mention):
        number, _, name = value.partition(" ")
        match = regex.fullmatch(self.pattern, mention)
        edits = [(match.span("number"), number), (match.span("name"), name.title())]
        for (start, end), replacement in sorted(edits, reverse=True):
            mention = mention[:start] + replacement + mention[end:]
        return mention


class Email(EntityType):
    """An email address. The surrogate preserves punctuation, Unicode scripts and the TLD."""

    name = "email"
    pattern = r"(?<![\w.%+-])\.*+\K[\w%+-][\w.%+-]*+@(?:[\p{L}\p{M}0-9-]++\.)+[\p{L}\p{M}]{2,}+"
    hint = "@"

    def value(self, mention):
        return mention.lower()

    def shape(self, value):
        prefix, _, tld = value.rpartition(".")
        return _to_mask(prefix) + "." + tld

    def invent(self, shape, rng, attempt):
        mask, _, tld = shape.rpartition(".")
        mask = mask.replace("@", "9" * (attempt // _ATTEMPTS_BEFORE_WIDENING) + "@")
        return _fill_mask(mask, rng) + "." + tld

    def render(self, value, mention):
        case_template = mention.ljust(len(value))
        return "".join(
            new.upper() if old.isupper() else new
            for new, old in zip(value, case_template)
        )


class NamePart(EntityType):
    """A given or family name, detected from lists of common names or from context.

    Context cues are a preceding title or introduction, or a following verb typically used of people.
    A full name may include two family names. Initials and particles such as "van" are preserved.
    Once a name is detected, it is matched throughout the document, including in uppercase.
    """

    _WORD = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}++(?:-?\p{Lu}\p{Ll}++)*+\b"
    ANY_CASE = rf"(?:{_WORD}|\p{{Lu}}{{3,}}+(?:-\p{{Lu}}++)*+\b)"
    _TITLE = "|".join(names.TITLES)
    _GIVEN = "|".join(name.title() for name in names.GENDER_BY_NAME)
    _PARTICLE = f"(?:(?:{'|'.join(names.PARTICLES)}) )?"
    _COMMON = f"(?:(?P<given_name>{_GIVEN}) )"
    _FAMILY = "|".join(names.FAMILY_NAMES)
    _INTRODUCTION = f"(?i:{'|'.join(names.INTRODUCTION_PHRASES)}) "
    _DEED = rf" (?:{'|'.join(names.PERSON_VERBS)})\b"
    _RARE = rf"(?!(?:{_TITLE}|{'|'.join(names.SENTENCE_STARTERS)})\b)(?P<given_name>{_WORD})"
    pattern = (
        rf"\b(?:(?:(?P<title>{_TITLE})\.? ){{1,3}}+(?:(?P<given_name>{_WORD}) {_COMMON}{{0,2}})?"
        rf"|{_COMMON}{{1,3}})(?:\p{{Lu}}\. ?){{0,3}}{_PARTICLE}(?P<family_name>{ANY_CASE})"
        rf"(?: (?!(?:{_TITLE}|{_GIVEN})\b)(?P<family_name>{_WORD}))?"
        rf"|\b(?P<given_name>{_GIVEN.upper()}) (?P<family_name>{ANY_CASE})"
        rf"|\b(?P<family_name>{_FAMILY}), (?P<given_name>{_GIVEN})\b(?! \p{{Lu}})"
        rf"|\b{_RARE} (?P<family_name>(?:{_FAMILY})\b|{_WORD}(?={_DEED}))"
        rf"|\b{_INTRODUCTION}{_RARE}(?: {_PARTICLE}(?P<family_name>{_WORD})){{0,2}}"
    )
    hint = (
        rf"(?:(?:{_TITLE})\.?|{_GIVEN}|{_GIVEN.upper()}) {_PARTICLE}\p{{Lu}}"
        rf"|{_FAMILY}|{_INTRODUCTION}|\p{{Lu}}\S* \p{{Lu}}\S*{_DEED}"
    )

    def find(self, text):
        shapes = {}
        for match in regex.finditer(self.pattern, text):
            for value in map(self.value, match.captures(self.name)):
                title_gender = names.TITLES.get(match["title"], names.UNKNOWN)
                shapes[value] = (
                    f"{names.detect_script(value[0])} {self.gender(value, title_gender)}"
                )
        for match in regex.finditer(rf"\b{self.ANY_CASE}", text) if shapes else ():
            if (value := self.value(match[0])) in shapes:
                yield Mention(*match.span(), self.name, value, shapes[value])

    def value(self, mention):
        return mention.lower()

    def gender(self, value: str, title_gender: str) -> str:
        raise NotImplementedError

    def fits(self, value, shape):
        return True

    def render(self, value, mention):
        return value.upper() if mention.isupper() else value.title()


class GivenName(NamePart):
    name = "given_name"

    def gender(self, value, title_gender):
        return names.GENDER_BY_NAME.get(value, title_gender)

    def invent(self, shape, rng, attempt):
        script, gender = shape.split()
        return names.generate_given_name(names.get_script(script), gender, rng, attempt)


class FamilyName(NamePart):
    name = "family_name"

    def gender(self, value, title_gender):
        return names.infer_family_name_gender(value)

    def invent(self, shape, rng, attempt):
        script, gender = shape.split()
        return names.generate_family_name(
            names.get_script(script), gender, rng, attempt
        )


ENTITY_TYPES = {
    entity_cls.name: entity_cls()
    for entity_cls in (
        *(
            Email,
            BankAccount,
            PaymentCard,
            SocialSecurityNumber,
            Phone,
            IPv4Address,
            IPv6Address,
        ),
        *(MacAddress, StreetAddress, GivenName, FamilyName),
    )
}


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, Mention]]:
    """Yield ``(text index, mention)`` pairs in order, resolving overlaps by leftmost-longest match."""
    hints = {kind.hint for kind in ENTITY_TYPES.values()}
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(texts, "|".join(f"(?:{h})" for h in hints))
    )
    texts = texts.take(candidate_indices)
    hint_matches = {
        hint: pc.match_substring_regex(texts, hint).to_pylist() for hint in hints
    }
    for i, text in enumerate(texts.to_pylist()):
        mentions = [
            m
            for kind in ENTITY_TYPES.values()
            if hint_matches[kind.hint][i]
            for m in kind.find(text)
        ]
        last_end = 0
        for mention in sorted(mentions, key=lambda m: (m.start, -m.end)):
            if mention.start >= last_end:
                last_end = mention.end
                yield int(candidate_indices[i]), mention


def _to_mask(value: str) -> str:
    """Replace each digit with 9 and each letter with the first vowel of its script."""
    return regex.sub(
        r"\p{N}",
        "9",
        regex.sub(r"\p{L}", lambda m: _get_letter_script(m[0]).vowels[0], value),
    )


def _fill_mask(mask: str, rng: Random) -> str:
    """Generate a pronounceable value that `_to_mask` maps back to `mask`."""

    def sample_char(match: regex.Match) -> str:
        if match[0] == "9":
            return rng.choice(string.digits)
        script = _get_letter_script(match[0])
        return rng.choice(script.vowels if match.start() % 2 else script.consonants)

    return regex.sub(r"[\p{L}9]", sample_char, mask)


def _get_letter_script(letter: str) -> names.Script:
    return names.get_script(names.detect_script(letter))


def _luhn_check_digit(payload: str) -> str:
    weighted = (
        int(digit) * (2 - pos % 2) for pos, digit in enumerate(reversed(payload))
    )
    return str(-sum(sum(divmod(product, 10)) for product in weighted) % 10)


def _build_iban(country: str, account: str) -> str:
    number = int("".join(str(int(char, 36)) for char in f"{account}{country}00"))
    return f"{country}{98 - number % 97:02}{account}"
