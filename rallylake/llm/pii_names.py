"""Detect person names from their form and context, using only regular expressions.

A sequence of capitalised words is treated as a name if it follows a title or an introductory cue, precedes a speech
verb, has initials, or contains a common given name. Uncased scripts require a title, a label or a common name.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names by script and gender. Each is only ever replaced by another name from the same list.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): "Alice Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Hannah Isabel Jane "
    "Jennifer Julia Laura Linda Lucía Maria Marie Mary Olivia Petra Sarah Sophie Susan".split(),
    (
        "Latin",
        "male",
    ): "Andreas Antonio Bob Carlos Daniel David Hans Jacques James Javier John José Juan Klaus Luis "
    "Matthew Michael Miguel Paul Peter Pierre Richard Robert Stefan Thomas William".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Ελένη Κατερίνα Μαρία Σοφία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
    ("Arabic", "female"): "خديجة زينب عائشة فاطمة مريم".split(),
    ("Arabic", "male"): "إبراهيم أحمد خالد محمد يوسف".split(),
}

# Titles, name particles, and context cues that typically precede or follow a person's name.
_ABBREVIATED_TITLES = "Mr Mrs Ms Dr Prof Mme Mlle Sr Sra".split()
_TITLES = "Miss Doctor Professor Herr Frau Monsieur Madame Señor Señora господин госпожа".split()
_PARTICLES = "al bin da de del della den der di dos du el ibn la le ter van von".split()
_LEADING_NAME_CUES = (
    "asked, author:, call, cc:, contact, contact:, dear, from:, I am, interviewed, married, met, name is, name:, "
    "signed, signed by, thanked, thanks to, to:, told, written by, ich heiße, je m'appelle, me llamo, зовут"
).split(", ")
_TRAILING_NAME_CUES = "asked, replied, said, says, told, was born, wrote, sagte, a dit, dijo, сказал, сказала".split(
    ", "
)

# Capitalised words excluded from names: sentence starters, weekdays, and organisation and place suffixes.
_COMMON_WORDS = (
    "After Also An And As At Before But Dear For From He Hello Her Here Hi His However If In It Its Madam My No Now "
    "On Our Please She Sir So Sorry Thanks That The Their Then There These They This Today We Well When With Yes "
    "Yesterday You Your Monday Tuesday Wednesday Thursday Friday Saturday Sunday"
).split()
_ORGANISATION_WORDS = (
    "Airlines Airport Avenue Bank Center Centre City College Committee Company Corporation Council Court Department "
    "Foundation Group Hospital House Inc Institute License Ltd Ministry Nations Office Party Police Road School "
    "Service Services States Street Support Team Times Union University"
).split()

# Common Chinese family names that rarely start other words, and context cues for Chinese, Japanese and Arabic names.
_HAN_FAMILY_NAMES = "王李张張刘劉陈陳杨楊赵趙吴吳徐孙孫朱郭郑鄭梁宋冯馮邓鄧曹彭"
_HAN_LABELS = "姓名： 姓名: 氏名： 联系人： 作者： 我叫".split()
_HAN_TITLES = "先生 女士 小姐 教授 博士 医生 老师".split()
_ARABIC_TITLES = "الأستاذ الدكتور الدكتورة السيد السيدة الشيخ".split()


def _regex_any_of(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


_START = r"(?<![\p{Lu}\p{Ll}0-9])"
_END = r"(?![\p{Lu}\p{Ll}0-9])"
_HAN = r"\p{IsHan}"
_ARABIC = r"[\p{IsArabic}&&\p{L}]"
_ALL_GIVEN_NAMES = [name for names in GIVEN_NAMES.values() for name in names]

GIVEN_NAME_PATTERN = _regex_any_of(
    dict.fromkeys([*_ALL_GIVEN_NAMES, *map(str.upper, _ALL_GIVEN_NAMES)])
)
_CAPITALISED_WORD = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
NAME_PART_PATTERN = rf"{_CAPITALISED_WORD}|\p{{Lu}}{{2,}}+|{_HAN}++|{_ARABIC}{{3,}}+"


def _cased_name_pattern() -> str:
    stopword = _regex_any_of(
        [*_ABBREVIATED_TITLES, *_TITLES, *_COMMON_WORDS, *_ORGANISATION_WORDS]
    )
    word = rf"(?!{stopword}{_END}){_CAPITALISED_WORD}{_END}"
    all_caps_word = rf"(?!{stopword.upper()}{_END})\p{{Lu}}{{2,}}+{_END}"
    initial = r"\p{Lu}\. ?"
    particles = f"(?:{_regex_any_of(_PARTICLES)} ){{0,2}}"
    next_part = f"(?: (?:{initial}){{0,3}}{particles}{word})"
    # Exclude vowels: a vowel followed by a period may be a one-letter word ending a sentence.
    consonant_initial = r"[B-DF-HJ-NP-TV-XZБ-ДЖЗК-НП-ТФ-Щ]\."
    after_title = rf"(?<={_START}(?:{_regex_any_of(_ABBREVIATED_TITLES)}\.?|{_regex_any_of(_TITLES)}) (?:{_regex_any_of(_PARTICLES)} )?)"
    patterns = (
        rf"{after_title}(?:{initial}){{0,3}}(?:{word}{next_part}{{0,3}}+|{all_caps_word})",
        rf"(?={GIVEN_NAME_PATTERN} )(?:{word}{next_part}{{1,3}}+|{all_caps_word}(?: {all_caps_word}){{1,2}}+)",
        rf"(?=\S{{1,40}}+ {GIVEN_NAME_PATTERN}{_END}){word}, {word}(?!{next_part})",
        rf"(?=\S{{1,40}}+ {consonant_initial}){word}{next_part}{{1,3}}+",
        rf"(?=(?:\S{{1,40}}+ )?{consonant_initial})(?:\p{{Lu}}\. ){{2,3}}{word}",
        rf"{word}{next_part}{{1,2}}+(?= {_regex_any_of(_TRAILING_NAME_CUES)}{_END})",
        rf"(?={word}{next_part})(?<={_START}(?iu:{_regex_any_of(_LEADING_NAME_CUES)}) ){word}{next_part}{{1,3}}+",
    )
    return rf"(?=\p{{Lu}}){_START}{_regex_any_of(patterns)}(?! {_regex_any_of(_ORGANISATION_WORDS)}{_END})"


def _uncased_name_pattern() -> str:
    han_patterns = (
        rf"[{_HAN_FAMILY_NAMES}]{_HAN}{{1,2}}?(?={_regex_any_of(_HAN_TITLES)}|说)",
        rf"(?<!{_HAN})[{_HAN_FAMILY_NAMES}](?!{_regex_any_of(_HAN_TITLES)}){_HAN}{{1,2}}(?!{_HAN})",
        rf"(?<={_regex_any_of(_HAN_LABELS)}){_HAN}{{2,4}}(?!{_HAN})",
        rf"(?<!{_HAN}){_HAN}{{2,5}}(?=さん)",
    )
    patronymic = f"(?: (?:بن )?{_ARABIC}{{3,}}+)"
    arabic_patterns = (
        rf"(?<={_regex_any_of(_ARABIC_TITLES)} ){_ARABIC}{{3,}}+{patronymic}?",
        f"{GIVEN_NAME_PATTERN}{patronymic}",
    )
    return rf"(?=\p{{Lo}})(?:{_regex_any_of(han_patterns)}|(?<!{_ARABIC}){_regex_any_of(arabic_patterns)})"


NAME_PATTERN = (
    rf"(?=[\p{{Lu}}\p{{Lo}}])(?:{_cased_name_pattern()}|{_uncased_name_pattern()})"
)


def document_names_pattern(text: Column | str) -> Column:
    """Build a per-document regex matching every occurrence of any detected name part, or null if there are no names.

    Initials and particles such as "van" are excluded, which preserves the format of the name.
    """
    names = F.array_join(F.regexp_extract_all(text, F.lit(NAME_PATTERN), 0), " ")
    parts = F.array_distinct(
        F.regexp_extract_all(
            F.concat_ws(" ", names, F.upper(names)), F.lit(NAME_PART_PATTERN), 0
        )
    )
    # Sort descending so that each part is tried before any of its prefixes.
    alternation = F.nullif(
        F.array_join(
            F.sort_array(F.array_except(parts, _uppercase_particles()), False), "|"
        ),
        F.lit(""),
    )
    return F.concat(
        F.lit(rf"(?=[\p{{Lu}}\p{{Lo}}])(?<!{_ARABIC})(?:"),
        alternation,
        F.lit(f"){_END}(?!{_ARABIC})"),
    )


def _uppercase_particles() -> Column:
    return F.lit([particle.upper() for particle in _PARTICLES])
