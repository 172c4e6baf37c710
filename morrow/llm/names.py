"""Lookup tables and helpers for detecting personal names and generating synthetic ones."""

import unicodedata
from dataclasses import dataclass
from random import Random

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"


@dataclass(frozen=True)
class Script:
    """A script's letters, with common given names and given and family name suffixes by gender."""

    consonants: str
    vowels: str
    given: dict[str, str]
    given_endings: dict[str, str]
    family_endings: dict[str, str]


SCRIPTS = {
    "LATIN": Script(
        consonants="bcdfghjklmnprstvz",
        vowels="aeiou",
        given={
            FEMALE: "aisha alice anna barbara camille carmen charlotte claire elena elizabeth "
            "emily emma fatima hannah isabel jane jennifer jessica julia karen laura linda lucía "
            "margaret maria marie mary maría monika olivia patricia sarah sophie susan ursula",
            MALE: "ahmed andrew antonio brian carlos charles daniel david françois george hans "
            "jacques james javier john joseph josé juan jürgen kevin klaus luis matthew michael "
            "miguel mohammed paul peter pierre richard robert stefan thomas william wolfgang",
        },
        given_endings={
            FEMALE: "a ia ina elle",
            MALE: "o an us ert",
            UNKNOWN: "y el in",
        },
        family_endings={UNKNOWN: "son er ez ini ley mann ard"},
    ),
    "CYRILLIC": Script(
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        given={
            FEMALE: "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        },
        given_endings={FEMALE: "ина ия ана", MALE: "ий ан имир", UNKNOWN: "я"},
        family_endings={
            FEMALE: "ова ева ина ская",
            MALE: "ов ев ин ский",
            UNKNOWN: "енко ук",
        },
    ),
    "GREEK": Script(
        consonants="βγδκλμνπρτφχ",
        vowels="αειο",
        given={
            FEMALE: "άννα αικατερίνη βασιλική ειρήνη ελένη μαρία σοφία",
            MALE: "ανδρέας γεώργιος γιάννης γιώργος δημήτρης κώστας νίκος",
        },
        given_endings={FEMALE: "ία ίνη", MALE: "ιος ής", UNKNOWN: "ι"},
        family_endings={FEMALE: "ου άκη", MALE: "ος άκης", UNKNOWN: "άν"},
    ),
}

# Honorifics mapped to the gender they imply.
TITLES = {
    **dict.fromkeys(["Mr", "Herr", "Monsieur", "Señor", "Sr"], MALE),
    **dict.fromkeys(
        ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra"], FEMALE
    ),
    **dict.fromkeys(["Dr", "Prof", "Mx"], UNKNOWN),
}

# Particles that precede a family name.
PARTICLES = ("da", "de", "de la", "del", "di", "du", "van", "van den", "van der", "von")

# A selection of the most common family names worldwide.
FAMILY_NAMES = (
    "Brown Davis Dubois Fernández García González Hassan Hernández Hussain Johnson Jones Khan "
    "Kumar López Martínez Miller Müller Nguyen Patel Rodríguez Rossi Sato Schmidt Sharma Silva "
    "Singh Smith Suzuki Taylor Wang Williams Wilson Yang Zhang"
).split()

# Context cues for name detection: self-introductions and verbs typically used with a person.
INTRODUCTION_PHRASES = (
    "my name is",
    "mein name ist",
    "ich heiße",
    "je m'appelle",
    "me llamo",
)
PERSON_VERBS = (
    "asked",
    "married",
    "met",
    "replied",
    "said",
    "says",
    "signed",
    "told",
    "wrote",
)

# Words that are capitalised at the start of a sentence but are not names.
SENTENCE_STARTERS = (
    "After An And As At But By Dear For From He Hello Her Hi His If In It My Now Of On Our She So "
    "Thanks That The Their Then They This To Today We When With Yesterday Your"
).split()

GENDER_BY_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given.items()
    for name in names.split()
}

_LETTERS_CACHE: dict[str, str] = {}


def detect_script(letter: str) -> str:
    """Return the script from the letter's Unicode name, or Latin if it has too few letters."""
    name = unicodedata.name(letter, "").partition(" ")[0]
    return (
        name
        if name in SCRIPTS or len(_letters_by_script().get(name, "")) > 9
        else "LATIN"
    )


def get_script(name: str) -> Script:
    """Look up a script in `SCRIPTS`, or build a fallback from its Unicode letters."""
    if name in SCRIPTS:
        return SCRIPTS[name]
    letters = _letters_by_script()[name]
    suffixes = " ".join(letters[:9])
    suffixes_by_gender = dict.fromkeys((FEMALE, MALE, UNKNOWN), suffixes)
    return Script(letters, letters, {}, suffixes_by_gender, {UNKNOWN: suffixes})


def infer_family_name_gender(name: str) -> str:
    """Infer gender from the suffix of a lowercase family name."""
    suffixes = get_script(detect_script(name[0])).family_endings
    return next(
        (g for g in suffixes if name.endswith(tuple(suffixes[g].split()))), UNKNOWN
    )


def generate_given_name(script: Script, gender: str, rng: Random, attempt: int) -> str:
    """Pick a common name first, if available, and generate longer synthetic names on each retry."""
    if attempt == 0 and gender in script.given:
        return rng.choice(script.given[gender].split())
    return _generate_stem(script, rng, attempt) + rng.choice(
        script.given_endings[gender].split()
    )


def generate_family_name(script: Script, gender: str, rng: Random, attempt: int) -> str:
    return _generate_stem(script, rng, attempt) + rng.choice(
        script.family_endings[gender].split()
    )


def _generate_stem(script: Script, rng: Random, attempt: int) -> str:
    letters = [script.consonants, *[script.vowels, script.consonants] * (attempt + 1)]
    return "".join(map(rng.choice, letters))


def _letters_by_script() -> dict[str, str]:
    """Return normalised lowercase or caseless Unicode BMP letters by script, cached lazily."""
    if not _LETTERS_CACHE:
        for letter in map(chr, range(2**16)):
            is_normalized = (
                letter == unicodedata.normalize("NFKC", letter).upper().lower()
            )
            if is_normalized and unicodedata.category(letter) in ("Ll", "Lo"):
                script = unicodedata.name(letter, "").partition(" ")[0]
                _LETTERS_CACHE[script] = _LETTERS_CACHE.get(script, "") + letter
    return _LETTERS_CACHE
