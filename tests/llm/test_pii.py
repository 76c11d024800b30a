"""Test PII detection and surrogate generation. All names, numbers and credentials are fake."""

from __future__ import annotations

import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import queries
from starcast.llm.pii.detection import find_mentions, iban_remainder, luhn_remainder
from starcast.llm.pii.names import (
    FEMALE,
    GENDER_BY_NAME,
    HAN_GIVEN_NAMES,
    MALE,
    SCRIPTS,
    script_of,
)
from starcast.llm.pii.replacement import assign_surrogates, replace_personal_data
from starcast.llm.pii.surrogates import generate_surrogate, format_like_mention
from starcast.operators.keyed import create_small_df
from tests.llm.corpus import documents, make_text, read_rows, with_conflicting_columns

KEY = b"a key for the tests"
FORMATTED_PII = [
    ("email", "Jo.Roe+x7@mail.example.org"),
    ("email", "çé.12@mail3.example.com"),
    ("phone", "+1 (017) 555-7713"),
    ("phone", "212.555.0143"),
    ("phone", "+44 20 7946 0958"),
    ("phone", "020 7946 0958"),
    ("phone", "01 99 00 12 34"),
    ("phone", "2125550143"),
    ("street", "221B Long Quill Street"),
    ("street", "Musterstraße 12"),
    ("street", "8, rue de la Plume"),
    ("street", "Calle Pluma, 3"),
    ("card", "4111 1111 1111 1111"),
    ("card", "9807915762804490"),
    ("card", "3782-822463-10005"),
    ("ssn", "078-05-1120"),
    ("iban", "DE89 3704 0044 0532 0130 00"),
    ("ipv4", "192.0.2.17"),
    ("ipv6", "2001:db8::8a2e:370:7334"),
    ("mac", "00:00:5E:00:53:AF"),
    ("secret", "AKIA" + "MADEUP234567TEST"),
]


def detect_pii(text: str) -> list[tuple[str, str]]:
    (mentions,) = find_mentions(pa.array([text])).to_pylist()
    return [
        (mention["kind"], text[mention["start"] : mention["end"]])
        for mention in mentions
    ]


def shape(text: str) -> str:
    return re.sub(r"\w", "x", text)


def get_replacements(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.replaced]


@pytest.mark.parametrize(("kind", "written"), FORMATTED_PII)
def test_surrogate_preserves_kind_and_format(kind, written):
    assert detect_pii(f"🙂 see {written}. Or\n{written}$$$") == [(kind, written)] * 2
    value = find_mentions(pa.array([written]))[0][0]["value"].as_py()
    surrogate = format_like_mention(
        written, kind, generate_surrogate(KEY, kind, value, None, 0)
    )
    assert surrogate != written and shape(surrogate) == shape(written)
    assert detect_pii(surrogate) == [(kind, surrogate)]
    assert (
        format_like_mention(
            written, kind, generate_surrogate(b"other", kind, value, None, 0)
        )
        != surrogate
    )


@pytest.mark.parametrize(
    ("kind", "written", "sequel"),
    [
        ("iban", "BE68 5390 0754 7034", "EUR"),
        ("iban", "BE68539007547034", "2024 PAID"),
        ("phone", "+44 20 7946 0958", "2024"),
    ],
)
def test_detects_number_followed_by_extra_groups(kind, written, sequel):
    assert (
        detect_pii(f"{written} {sequel} {written} {written}") == [(kind, written)] * 3
    )


@pytest.mark.parametrize(
    ("setting", "secret"),
    [
        ("postgres://admin:{}@db.example.org:5432/shop", "made-up"),
        ("Cookie: id=eyJ{};", "hbGciOiJub25lIn0.eyJzdWIiOiJtYWRlIHVwIn0.bWFkZSB1cA"),
        ("Authorization: Bearer {}.", "madeUp0123456789madeUp"),
        ("STORE_SECRET_ACCESS_KEY={}", "madeUp0123456789/madeUp"),
        (
            "-----BEGIN TEST PRIVATE KEY-----\n{}-----END TEST PRIVATE KEY-----",
            "bWFkZSB1cA\n" * 3,
        ),
    ],
)
def test_detects_credential_from_context(setting, secret):
    assert detect_pii(setting.format(secret)) == [("secret", secret)]
    surrogate = generate_surrogate(KEY, "secret", secret, None, 0)
    assert surrogate != secret and shape(surrogate) == shape(secret)


def test_email_surrogate_preserves_capitalization():
    assert (
        format_like_mention("Jo.Roe@Example.org", "email", "ab.cde@fghijkl.org")
        == "Ab.Cde@Fghijkl.org"
    )


FRAGMENTS = [
    *(mention_text for _, mention_text in FORMATTED_PII),
    *"Mary Quill Mr. J. van O' Mc ANNA Иван 王 秀 女士 token= Bearer eyJa .eyJa.b ://a: İ ß".split(),
    *" \n\0\xa0-.:@'\"+1",
]


@settings(deadline=None, derandomize=True, max_examples=500)
@given(
    st.lists(
        st.tuples(st.sampled_from(FRAGMENTS), st.sampled_from(["", " "])).map("".join)
    )
)
def test_mentions_never_overlap_and_each_can_be_replaced(fragments):
    text, prev_end = "".join(fragments), 0
    for start, end, *entity in map(
        dict.values, find_mentions(pa.array([text]))[0].as_py()
    ):
        assert prev_end <= start < end
        assert format_like_mention(
            text[start:end], entity[0], generate_surrogate(KEY, *entity, 0)
        )
        prev_end = end


def test_detects_assigned_secrets_and_adjacent_numbers_separately():
    text = 'token = "04dbebab91ab8568", password=b7db7aa4a5fc; +1 (017) 555-7713 97.51.17.173'
    assert detect_pii(text) == [
        ("secret", "04dbebab91ab8568"),
        ("secret", "b7db7aa4a5fc"),
        ("phone", "+1 (017) 555-7713"),
        ("ipv4", "97.51.17.173"),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 2.0. Pi is 3.1415926535897932.",
        "On 2024-05-17 at 12:30:45, release 1.2.3.4.5 sold 100-2000 units, +15 or 999.1.1.1",
        "The password: whatever you like. Meet @noon in std::vector, Marianas Trench.",
        "Bearer responsibilities: draw 03-11-19-27-35-43 at https://example.org:8080/@all",
        "A digest such as 0a:1b:2c:3d:4e:5f:60:71 names no device.",
        "a" * 200_000 + "@" + "1" * 200_000,
    ],
    ids=range(6),
)
def test_clean_text_has_no_mentions(text):
    assert detect_pii(text) == []


@pytest.mark.parametrize(
    ("text", "given_names", "surnames"),
    [
        ("Mary J. Quill came. Quill left.", "Mary", "Quill Quill"),
        ("Mr.\xa0J.R. Quill", "", "Quill"),
        ("Dr. Ludwig van der Berg; Berg", "Ludwig", "Berg Berg"),
        ("Maria de la Cruz", "Maria", "Cruz"),
        ("Anna Maria Elena Quill", "Anna Maria Elena", "Quill"),
        ("Juan García López, or Lopez", "Juan", "García López Lopez"),
        ("Иван Сергеевич Петров", "Иван", "Сергеевич Петров"),
        ("Jean-Luc Roe-Quill", "Jean Luc", "Roe Quill"),
        ("Mary Quill John Roe", "Mary John", "Quill Roe"),
        ("Mr. O'Neil, O'NEIL and Herr Weiß, WEISS", "", "O'Neil O'NEIL Weiß WEISS"),
        ("Anna Quill, LE LIVRE D'ANNA", "Anna ANNA", "Quill"),
        ("Μαρία Παπαδάκη, ΠΑΠΑΔΑΚΗ", "Μαρία", "Παπαδάκη ΠΑΠΑΔΑΚΗ"),
    ],
)
def test_detects_every_part_of_a_name(text, given_names, surnames):
    mentions = detect_pii(text)
    assert [
        name for kind, name in mentions if kind == "given_name"
    ] == given_names.split()
    assert [name for kind, name in mentions if kind == "surname"] == surnames.split()


@pytest.mark.parametrize("name", ["сергеевич", "ивановна"])
def test_surrogate_preserves_patronymic_suffix(name):
    surrogate = generate_surrogate(KEY, "surname", name, None, 0)
    assert surrogate != name and surrogate[-4:] == name[-4:]


def test_surrogates_have_valid_check_digits():
    for attempt in range(20):
        assert (
            luhn_remainder(
                generate_surrogate(KEY, "card", "4111111111111111", None, attempt)
            )
            == 0
        )
        iban = generate_surrogate(KEY, "iban", "GB82WEST12345698765432", None, attempt)
        assert iban_remainder(iban) == 1


@pytest.mark.parametrize("name", ["mary", "john", "ольга", "иван", "ελένη", "νίκος"])
def test_listed_and_synthetic_given_names_preserve_gender_and_script(name):
    gender = GENDER_BY_NAME[name]
    script = script_of(name[0])
    listed_name, synthetic_name = (
        generate_surrogate(KEY, "given_name", name, gender, n) for n in (0, 9)
    )
    assert listed_name in SCRIPTS[script].given_names[gender]
    assert synthetic_name.endswith(tuple(SCRIPTS[script].given_endings[gender]))
    assert set(map(script_of, synthetic_name)) == {script}


def test_surrogates_are_consistent_across_formats_and_documents(spark):
    long_text = make_text(150_000, 0)
    rows = [
        (1, "Mary Quill met John Quill. Ms. Quill left; MARY called (212) 555-0143."),
        (
            2,
            "Call +1 212-555-0143 for Mary Quill, or Jo@example.org, that is jo@example.org",
        ),
        (3, "Ольга Петрова и Иван Петров. 请联系王秀英女士，王秀英在北京。"),
        *[(4, "10.0.0.1")] * 2,
        *[(None, f"{long_text} 10.0.0.1"), (5, None), (6, ""), (7, long_text)],
    ]
    df = with_conflicting_columns(documents(spark, rows))
    masked_df = replace_personal_data(df, KEY)
    assert masked_df.columns == df.columns
    result = masked_df.collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in rows
    )
    by_id = {row.doc_id: row for row in result}

    mary, quill, john, *repeated, phone = get_replacements(by_id[1])
    assert repeated == [quill, quill, mary.upper()]
    assert by_id[1].text.startswith(
        f"{mary} {quill} met {john} {quill}. Ms. {quill} left"
    )
    assert (GENDER_BY_NAME[mary.lower()], GENDER_BY_NAME[john.lower()]) == (
        FEMALE,
        MALE,
    )
    assert not {mary, quill, john} & {"Mary", "Quill", "John"}

    intl_phone, *full_name, capitalized_email, lowercase_email = get_replacements(
        by_id[2]
    )
    assert intl_phone == f"+1 {phone[1:4]}-{phone[6:]}" and full_name == [mary, quill]
    assert capitalized_email == lowercase_email.capitalize() != lowercase_email

    _, female_surname, _, male_surname, *chinese_names = get_replacements(by_id[3])
    assert female_surname.endswith("а") and not male_surname.endswith("а")
    assert chinese_names[:2] == chinese_names[2:] and set(chinese_names[1]) <= set(
        HAN_GIVEN_NAMES[FEMALE]
    )

    assert (
        by_id[None].text == f"{long_text} {by_id[4].text}"
        and by_id[4].text != "10.0.0.1"
    )
    assert [by_id[n].text for n in (5, 6, 7)] == [None, "", long_text]


def test_surrogates_are_unique_and_differ_from_originals_despite_collisions(spark):
    addresses = [("ipv4", ".".join(str(n)), None) for n in range(1111, 4000)]
    names = [("given_name", name, gender) for name, gender in GENDER_BY_NAME.items()]
    df = create_small_df(
        spark, addresses + names, "kind string, value string, gender string"
    )
    mapping, repartitioned_mapping = (
        {
            row.value: row.surrogate
            for row in assign_surrogates(entities_df, KEY).collect()
        }
        for entities_df in (df, df.repartition(5))
    )
    assert mapping == repartitioned_mapping
    assert len(set(mapping.values()) - set(mapping)) == len(addresses + names)


def test_empty_input_returns_no_rows(spark):
    assert replace_personal_data(documents(spark, []), KEY).count() == 0


def test_replaces_only_pii_in_sample_data(spark, medium_dir):
    pii_pattern = r"\S+@[\w.]+|\(\d{3}\) \d{3}-\d{4}|\d+\.\d+\.\d+\.\d+|[0-9a-f]{16,}"
    masked_by_id = {
        row.doc_id: row for row in queries.surrogate_texts(spark, medium_dir).collect()
    }
    for row in read_rows(medium_dir, "documents"):
        result, originals = masked_by_id.pop(row["doc_id"]), re.findall(
            pii_pattern, row["text"]
        )
        assert result.n_replaced == len(originals)
        assert not any(original in result.text for original in originals)
        assert re.sub(pii_pattern, "", result.text) == re.sub(
            pii_pattern, "", row["text"]
        )
    assert not masked_by_id


@settings(max_examples=200, deadline=None)
@given(
    st.sampled_from(["fe80", "2001"]),
    st.lists(st.sampled_from(["0", "1", "beef"]), max_size=6),
)
def test_every_ipv6_address_has_multiple_distinct_surrogates(prefix, groups):
    (mentions,) = find_mentions(
        pa.array([f"route {prefix}::{':'.join(groups)} here"])
    ).to_pylist()
    assert len(mentions) == bool(groups)
    for value in (mention["value"] for mention in mentions):
        assert (
            len(
                {generate_surrogate(KEY, "ipv6", value, None, n) for n in range(9)}
                - {value}
            )
            > 3
        )


def test_replaces_ipv6_address_with_all_zero_suffix(spark):
    (row,) = replace_personal_data(
        documents(spark, [(1, "route fe80::0 here")]), KEY
    ).collect()
    assert re.fullmatch("route fe80::[1-9a-f] here", row.text)
