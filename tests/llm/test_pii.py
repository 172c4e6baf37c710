"""All names, addresses and numbers in these tests are synthetic."""

import re
import unicodedata
from random import Random

import pytest

from morrow.llm import names, queries
from morrow.llm.entities import ENTITY_TYPES, find_mentions
from morrow.llm.pii import replace_personal_data
from tests.llm.corpora import (
    documents,
    sort_rows,
    assign_doc_ids,
    odd_rows,
    to_string_array,
    collect_sorted_tuples,
)

KEY = b"made up for the test"
MENTIONS = {
    "Jo.Doe+7@Mail.example.org": "email",
    "почта@пример.рф": "email",
    "用户@例子.中国": "email",
    f"john.smith.{'x' * 80}@example.org": "email",
    "+1 (202) 555-0143": "phone",
    "+49 30 5550143": "phone",
    "202.555.0143": "phone",
    "4111 1111 1111 1111": "card",
    "378282246310005": "card",
    "4111111111111112": "card",
    "DE89 3704 0044 0532 0130 00": "iban",
    "078-05-1120": "ssn",
    "192.0.2.17": "ipv4",
    "2001:DB8::8A2E:370:7334": "ipv6",
    "00:00:5E:00:53:AF": "mac",
    "00-00-5e-00-53-af": "mac",
    "221 Old Quince Street": "street",
    "12, rue de la Tarte": "street",
    "Quittenstraße 5a": "street",
    "Anna-Quitte-Straße 17": "street",
    "Calle del Membrillo, 7": "street",
}


def extract_mentions(text: str) -> list:
    return [mention for _, mention in find_mentions(to_string_array([text]))]


def layout(text: str) -> str:
    return re.sub(r"\w", "x", text)


def replace_pii_in_texts(spark, texts, key=KEY, partitions=3) -> list[str]:
    result = replace_personal_data(
        documents(spark, assign_doc_ids(texts), partitions), key
    )
    return [text for _, text in sorted(collect_sorted_tuples(result, "doc_id", "text"))]


@pytest.mark.parametrize(("text", "kind"), MENTIONS.items())
def test_surrogate_is_valid_mention_with_same_format(text, kind):
    (mention,) = extract_mentions(f"See {text}.")
    assert (mention.start, mention.end, mention.kind) == (4, 4 + len(text), kind)
    for seed in range(20):
        value = ENTITY_TYPES[kind].invent(mention.shape, Random(seed), 0)
        surrogate = ENTITY_TYPES[kind].render(value, text)
        assert (
            layout(surrogate) == layout(text) and surrogate.isascii() == text.isascii()
        )
        assert [(m.kind, m.value) for m in extract_mentions(surrogate)] == [
            (kind, value)
        ]


def test_ignores_text_that_only_resembles_pii():
    numbers = "378282246310006, 2001 2002 2003 2005, 3.4111111111111111, 1.2.3.4.5, 300.1.1.1, +12"
    assert (
        extract_mentions(
            f"{numbers}, 2024-01-09, 12:30:45, a@b. The Big Apple, said Mary."
        )
        == []
    )


@pytest.mark.parametrize(
    "text",
    [
        "In 2008 Quince Street fell",
        "hotel 20240109",
        "fax 2024-01-09",
        "00:11:22:33:44:55:66",
    ],
)
def test_no_false_positives_for_addresses_or_national_phone_numbers(text):
    assert extract_mentions(text) == []


def test_national_and_abbreviated_formats_share_a_surrogate(spark):
    texts = [
        "+49 30 5550143",
        "Tel.: (030) 555 0143",
        "221 Quince Street",
        "221 Quince St.",
    ]
    international, national, full_street, short_street = surrogates = (
        replace_pii_in_texts(spark, texts)
    )
    assert list(map(layout, surrogates)) == list(map(layout, texts))
    assert re.sub(r"\D", "", national) == "0" + re.sub(
        r"\D", "", international
    ).removeprefix("49")
    assert full_street.removesuffix("reet") == short_street.removesuffix(".") and not {
        *surrogates
    } & {*texts}


def test_long_run_of_titles_is_scanned_in_linear_time():
    assert [
        m.value for m in extract_mentions("Dr. " * 200_000 + "and Prof. Dr. Stone")
    ][-1] == "stone"


def test_name_surrogates_preserve_gender_script_and_coreference(spark):
    texts = [
        "Mary Stone met Mr. Peter Stone. Then Mary left.",
        "Анна Петрова, Иван Петров",
        "Dr. Stone",
    ]
    english, russian, with_title = replace_pii_in_texts(spark, texts)
    match = re.fullmatch(r"(\w+) (\w+) met Mr\. (\w+) \2\. Then \1 left\.", english)
    female_name, family_name, male_name = match.groups()
    assert with_title == f"Dr. {family_name}" and not {
        female_name,
        family_name,
        male_name,
    } & {"Mary", "Stone", "Peter"}
    assert [
        names.GENDER_BY_NAME[name.lower()] for name in (female_name, male_name)
    ] == [names.FEMALE, names.MALE]
    parts = re.findall(r"\w+", russian.lower())
    assert {names.detect_script(part[0]) for part in parts} == {"CYRILLIC"}
    assert [names.infer_family_name_gender(part) for part in parts[1::2]] == [
        names.FEMALE,
        names.MALE,
    ]


@pytest.mark.parametrize(
    ("text", "given", "family"),
    [
        ("Dr. John F. Quince said", ["john"], ["quince"]),
        ("Prof. J.R. Quince", [], ["quince"]),
        ("Maria Membrillo Tarta", ["maria"], ["membrillo", "tarta"]),
        ("Sra. Maria Membrillo Tarta", ["maria"], ["membrillo", "tarta"]),
        ("Mrs. van der Kwee and Lucía de la Tarta", ["lucía"], ["kwee", "tarta"]),
        ("My name is Tariq Quince", ["tariq"], ["quince"]),
        ("Then Ngozi Quince wrote", ["ngozi"], ["quince"]),
        ("JOHN SMITH", ["john"], ["smith"]),
        (
            "Priya Sharma met Wei Zhang, Mohammed Hassan, Kevin Miller and Jessica Brown",
            ["priya", "wei", "mohammed", "kevin", "jessica"],
            ["sharma", "zhang", "hassan", "miller", "brown"],
        ),
        ("Pierre COING", ["pierre"], ["coing"]),
        (
            "Mary Stone Mr. Quince Peter Tart",
            ["mary", "peter"],
            ["stone", "quince", "tart"],
        ),
    ],
)
def test_detects_all_parts_of_multipart_names(text, given, family):
    mentions = extract_mentions(text)
    assert sorted(m.value for m in mentions) == sorted(given + family)
    assert all(m.kind == "given_name" for m in mentions if m.value in given)
    assert mentions[-1].kind == "family_name"


def test_detects_inverted_names_and_phone_numbers_but_not_organizations():
    mentions = extract_mentions("The Council said: Smith, John. Call 202 555 0143")
    assert [mention.value for mention in mentions] == ["smith", "john", "2025550143"]
    assert [
        mention.value for mention in extract_mentions("a." * 200_000 + " ...b@c.de")
    ] == ["b@c.de"]


def test_name_detected_in_one_document_is_replaced_across_corpus(spark, no_broadcasts):
    non_pii_text = (
        "Stone is heavy, and a stone on a stone on a stone is heavier than a stone."
    )
    texts = [
        "Mrs. Ngozi Stone came.",
        "Ngozi Stone again.",
        "For NGOZI, ngozi@x.org",
        non_pii_text,
    ]
    with_title, without_title, uppercase, unchanged = replace_pii_in_texts(spark, texts)
    given_name, family_name = re.fullmatch(
        r"Mrs\. (\w+) (\w+) came\.", with_title
    ).groups()
    assert without_title == f"{given_name} {family_name} again." and not {
        given_name,
        family_name,
    } & {"Ngozi", "Stone"}
    assert (
        uppercase.startswith(f"For {given_name.upper()}, ") and "ngozi" not in uppercase
    )
    assert unchanged == non_pii_text


@pytest.mark.parametrize(
    "text", ["用户@例子.中国", "사용자@예시.한국", "مستخدم@مثال.مصر", "Dr. Արամյան"]
)
def test_surrogates_preserve_unicode_script(text):
    def get_scripts(value: str) -> set[str]:
        return {unicodedata.name(char).split()[0] for char in value if char.isalpha()}

    (mention,) = extract_mentions(text)
    surrogate = ENTITY_TYPES[mention.kind].invent(mention.shape, Random(0), 0)
    assert surrogate != mention.value and get_scripts(surrogate) == get_scripts(
        mention.value
    )


def test_case_variants_of_a_name_share_a_surrogate(spark):
    (text,) = replace_pii_in_texts(spark, ["QUINCE: I am Mr. Quince."])
    uppercase, title_case = re.fullmatch(r"(\w+): I am Mr\. (\w+)\.", text).groups()
    assert uppercase == title_case.upper() != "QUINCE" and title_case.istitle()


def test_iban_boundary_is_determined_by_check_digits():
    iban = "BE68 5390 0754 7034"
    text = f"{iban} EUR 1200, {iban} {iban} BIC"
    assert [text[m.start : m.end] for m in extract_mentions(text)] == [iban] * 3


def test_entity_variants_share_a_key_dependent_surrogate(spark):
    texts = ["+1 (202) 555-0143", "202.555.0143", "JO@EXAMPLE.ORG", "jo@example.org"]
    international, national, upper, lower = replace_pii_in_texts(spark, texts)
    assert (
        re.sub(r"\D", "", international) == "1" + re.sub(r"\D", "", national)
        and upper == lower.upper()
    )
    assert replace_pii_in_texts(spark, texts, partitions=1) == [
        international,
        national,
        upper,
        lower,
    ]
    assert not {international, national, upper, lower} & {
        *texts,
        *replace_pii_in_texts(spark, texts, b"another"),
    }


def test_surrogates_stay_unique_and_avoid_originals_in_small_value_spaces(spark):
    texts = [f"{letter}@x.org" for letter in "abcdefghijklmnopqrstuvwxyz"]
    texts += [f"1.{n // 100}.{n // 10 % 10}.{n % 10}" for n in range(600)]
    texts += [
        f"{n} {a}{b} Road"
        for n in range(1, 10)
        for a in "AEIOU"
        for b in "bcdfghjklmnprstv"
    ]
    result = replace_personal_data(documents(spark, assign_doc_ids(texts)), KEY)
    rows = sorted(collect_sorted_tuples(result, "doc_id", "text", "n_widened"))
    _, surrogates, widened_counts = zip(*rows, strict=True)
    assert len(set(surrogates) - set(texts)) == len(texts)
    layout_changed = [
        layout(new) != layout(old) for new, old in zip(surrogates, texts, strict=True)
    ]
    assert list(widened_counts) == layout_changed and any(layout_changed)


def test_edge_case_rows_and_empty_tables(spark):
    assert replace_pii_in_texts(spark, []) == []
    pii_rows = [(None, "a@example.org"), (7, "a@example.org"), (7, "a@example.org")]
    result = replace_personal_data(documents(spark, odd_rows() + pii_rows), KEY)
    assert collect_sorted_tuples(
        result.filter("n_entities = 0"), "doc_id", "text"
    ) == sort_rows(odd_rows())
    changed_rows = collect_sorted_tuples(
        result.filter("n_entities = 1"), "text", "entities"
    )
    assert (
        changed_rows
        == [(changed_rows[0][0], [{"kind": "email", "start": 0, "end": 13}])] * 3
    )


def test_replaces_only_pii_in_sample_corpus(spark, study_dir, sample_rows):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\+1 \(\d+\) \d+-\d+|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+"
    )
    results = dict(
        collect_sorted_tuples(
            queries.surrogate_texts(spark, study_dir), "doc_id", "text"
        )
    )
    originals = {
        value for _, text in sample_rows for value in pii_pattern.findall(text)
    }
    surrogates = {
        value for text in results.values() for value in pii_pattern.findall(text)
    }
    assert len(surrogates - originals) == len(originals) > 0
    assert all(
        pii_pattern.split(results[doc_id]) == pii_pattern.split(text)
        for doc_id, text in sample_rows
    )
