"""Common given names and honorifics by script and gender, plus name components and patterns."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable
from dataclasses import dataclass

import regex

FEMALE, MALE = "female", "male"


@dataclass(frozen=True)
class Script:
    """Real given names for a script, and the letters and suffixes used to build synthetic names."""

    given_names: dict[str, list[str]]
    consonants: str
    vowels: str
    given_endings: dict[str, list[str]]
    surname_endings: list[str]


def _by_gender(female: str, male: str) -> dict[str, list[str]]:
    return {FEMALE: female.split(), MALE: male.split()}


SCRIPTS = {
    "LATIN": Script(
        _by_gender(
            "alice ana anna barbara camille carmen claire elena elizabeth emily emma fatima hannah "
            "ingrid isabel jane jennifer jessica julia karen laura linda lisa lucia maria marie "
            "mary monika nathalie olivia patricia petra priya sabine sarah sofia sophie susan",
            "ahmed andreas andrew antonio bob carlos charles daniel david diego françois george "
            "hans jacques james javier jean john joseph josé juan klaus luis marco matthew michael "
            "miguel mohammed nicolas paul pedro peter pierre richard robert stefan thomas william",
        ),
        "bdfgklmnprstv",
        "aeiou",
        _by_gender("lia na ra rina", "ric mund ron nald"),
        "berg ley man son ton".split(),
    ),
    "CYRILLIC": Script(
        _by_gender(
            "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
            "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        ),
        "бвгдзклмнпрст",
        "аеиоу",
        _by_gender("лина мила рина", "дим мир слав"),
        "ненко чук шко".split(),
    ),
    "GREEK": Script(
        _by_gender(
            "αικατερίνη βασιλική ελένη μαρία σοφία",
            "γιάννης γιώργος δημήτρης κώστας νίκος",
        ),
        "βγδκλμνπρστ",
        "αειο",
        _by_gender("λία νίκη ρίνα", "λάος νίδης ράτης"),
        "γλου ρίου".split(),
    ),
}

GENDER_BY_NAME = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names
}

# Honorifics that precede a name, mapped to the gender they imply.
TITLES = {
    title: gender
    for gender, titles in {
        FEMALE: "Frau Madame Miss Mme Mrs Mrs. Ms. Señora Sra. госпожа κυρία",
        MALE: "Herr Monsieur Mr Mr. Señor Sir Sr. господин κύριος",
        None: "Dr. Prof.",
    }.items()
    for title in titles.split()
}

# Lowercase particles that are part of the following surname.
PARTICLES = [
    *"bin da de del della di dos du ibn van von".split(),
    *("de la", "van de", "van den", "van der", "von der"),
]

# Feminine-to-masculine suffix mapping for languages with gendered surnames.
FAMILY_ENDINGS = {
    **{f"{suffix}а": suffix for suffix in ("ов", "ев", "ёв", "ин", "ын")},
    "кая": "кий",
    "άκη": "άκης",
    "ίδου": "ίδης",
    "οπούλου": "όπουλος",
}
# Typical suffixes of female given names. A fallback for when no name list or title gives a gender.
FEMININE_ENDINGS = ("a", "elle", "ette", "ie", "ine", "а", "я", "α", "η")

# Street types by position: after the street name, joined to it, or before it.
STREET_TYPES_AFTER = (
    "Ave Avenue Blvd Boulevard Drive Lane Rd Road St Street Terrace".split()
)
STREET_TYPES_JOINED = "allee gasse platz strasse straße weg".split()
STREET_TYPES_BEFORE = "Avenida Calle avenue boulevard chemin rue".split()

# Chinese names: honorifics that follow the name, common surnames and given-name characters.
HAN_TITLES = {"女士": FEMALE, "小姐": FEMALE, "先生": MALE}
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何林高罗"
# Extra surnames that remain available as surrogates even if a corpus contains all the common ones.
HAN_SPARE_SURNAMES = (
    "郑梁谢宋唐许韩冯邓曹彭曾肖田董袁潘于蒋蔡余杜叶程苏魏吕丁任沈姚卢姜崔钟谭陆汪范金"
)
HAN_GIVEN_NAMES = {FEMALE: "芳娜敏静丽艳娟霞秀玲婷雪", MALE: "伟强磊军勇杰涛明超刚辉鹏"}


def script_of(letter: str) -> str:
    """Return the first word of a letter's Unicode name, such as LATIN, CYRILLIC or CJK."""
    return unicodedata.name(letter, "").partition(" ")[0]


def plain(name: str) -> str:
    """Casefold a name and strip accents, which are often lost in all caps or on other keyboards."""
    decomposed = unicodedata.normalize("NFD", name.casefold())
    return "".join(char for char in decomposed if not unicodedata.combining(char))


def family_name(surname: str) -> str:
    """Normalise a lowercase surname to its masculine form, which is used as the canonical form."""
    for feminine, masculine in FAMILY_ENDINGS.items():
        if surname.endswith(feminine):
            return surname.removesuffix(feminine) + masculine
    return surname


def inflect_surname(mention: str, surname: str) -> str:
    """Return ``surname`` in its feminine form if ``mention`` has that suffix, else unchanged."""
    for feminine, masculine in FAMILY_ENDINGS.items():
        if surname.endswith(masculine) and plain(mention).endswith(plain(feminine)):
            return surname.removesuffix(masculine) + feminine
    return surname


def any_of(words: Iterable[str]) -> str:
    """Build a regex alternation of ``words``, ordered so that the longest is tried first."""
    return "|".join(
        word.replace(".", r"\.") for word in sorted(words, key=len, reverse=True)
    )


SPACE = r"[ \xa0]"
NAME_WORD = r"(?:\p{Lu}['’]|Ma?c(?=\p{Lu}))?\p{Lu}[\p{Ll}\p{M}]++\b"
NAME_SEPARATOR = (
    rf"{SPACE}(?:(?:(?:\p{{Lu}}\.){{1,2}}|{any_of(PARTICLES)}){SPACE}){{0,3}}"
)
CAPITALISED_WORD = regex.compile(
    rf"\b(?:{NAME_WORD}|(?:\p{{Lu}}['’])?\p{{Lu}}{{2,}}+\b)"
)
