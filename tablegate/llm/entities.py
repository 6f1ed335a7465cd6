"""Column expressions for regex-based detection of personally identifiable information (PII).

A person's name is detected as a known given name or title followed by a capitalised word. Any other occurrence
of those words in the same text, such as the surname alone, is treated as a mention of the same person.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

GIVEN_NAME, SURNAME = "given_name", "surname"
EMAIL = "email"
PHONE = "phone"
CARD = "card"
SSN = "ssn"
IP_ADDRESS = "ip_address"
SECRET = "secret"

NamePools = Mapping[tuple[str, str], Sequence[str]]

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES: NamePools = {
    (
        "Latin",
        "female",
    ): """Alice Anna Barbara Camille Carmen Claudia Elena Elizabeth Emily Emma Fatima Isabel Jane
        Jennifer Jessica Julia Katharina Laura Linda Lucía Maria Marie Mary Olivia Patricia Priya Sarah Sofia
        Sophie Susan""".split(),
    (
        "Latin",
        "male",
    ): """Ahmed Andreas Antonio Bob Carlos Charles Daniel David François James Javier John José
        Joseph Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Nicolas Paul Peter Pierre Richard Robert
        Thomas William""".split(),
    (
        "Cyrillic",
        "female",
    ): "Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αγγελική Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία".split(),
    ("Greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης".split(),
}

# Honorifics, and surname suffixes that indicate gender.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sra".split()
GENDERED_ENDING = (
    r"(?<=\p{L}{2})(?:ová|ska|ski|ев|ева|ин|ина|ов|ова|ская|ский|η|ης|ος|ου)\z"
)

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_CAPITALISED_WORD = r"\p{Lu}\p{L}++"
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"


class EntityFormat(NamedTuple):
    """Regex patterns for an entity's ``value`` and its ``lead``, a non-sensitive prefix that is preserved."""

    kind: str
    value: str
    lead: str = ""


def _standalone_number_pattern(pattern: str) -> str:
    """Wrap a pattern so that it does not match part of a longer number."""
    return rf"(?<!\d\.)(?:{pattern})(?![\p{{L}}\p{{N}}]|\.\d)"


ENTITY_FORMATS = (
    EntityFormat(
        EMAIL,
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}+",
    ),
    EntityFormat(
        SECRET,
        r"""[^\s"',;\p{L}\p{N}]{0,4}[\p{L}\p{N}][^\s"',;]{5,}+""",
        lead=r"""(?i:api[_-]?key|passwd|password|pwd|secret|token)["']?"""
        r"""(?:=|[ \t]{0,3}[=:][ \t]{0,3}(?=["']|[^\s\d"',;]{0,64}\d))["']?""",
    ),
    EntityFormat(
        SECRET, r"[A-Za-z0-9][A-Za-z0-9-]{15,}+", lead="AKIA|gh[oprsu]_|sk-|xox[bp]-"
    ),
    EntityFormat(
        CARD,
        _standalone_number_pattern(
            r"(?:\d{4}[ -]?){3}\d{4}|3\d{3}[ -]?\d{6}[ -]?\d{5}"
        ),
    ),
    EntityFormat(SSN, _standalone_number_pattern(r"\d{3}-\d{2}-\d{4}")),
    EntityFormat(
        IP_ADDRESS, _standalone_number_pattern(rf"(?:{_OCTET}\.){{3}}{_OCTET}")
    ),
    EntityFormat(
        PHONE,
        rf"(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[.-]\d{{4}}{_END}",
        lead=r"(?:\+?1[ .-]?)?",
    ),
    EntityFormat(
        PHONE,
        rf"\(?\d{{1,4}}\)?(?:[ .-]?\d){{6,10}}{_END}",
        lead=r"\+(?:\d{1,3}[ .-]|[17]|\d\d)",
    ),
)


def extract_name_words(text: Column, pools: NamePools) -> Column:
    """Extract the distinct words of all person names in a text, joined with ``|``."""
    given_names = "|".join(rf"\Q{name}\E" for pool in pools.values() for name in pool)
    given_pattern = rf"(?=\p{{Lu}})(?iu:{given_names}) "
    prefix_pattern = rf"(?:(?:{'|'.join(TITLES)})\.? ){{1,3}}(?:{given_pattern}){{0,2}}|(?:{given_pattern}){{1,2}}"
    person_pattern = rf"(?=\p{{Lu}}\p{{L}}++\.? \p{{Lu}}){_START}(?:{prefix_pattern})(?:O['’])?{_CAPITALISED_WORD}(?:-{_CAPITALISED_WORD})?"
    names = F.array_join(F.regexp_extract_all(text, F.lit(person_pattern), 0), " ")
    return F.array_join(
        F.array_except(
            F.regexp_extract_all(names, F.lit(_CAPITALISED_WORD), 0), F.lit(TITLES)
        ),
        "|",
    )


def mention_pattern(names: Column) -> Column:
    """Build a regex that matches any entity mention, given a text's ``names`` from :func:`extract_name_words`."""
    formats_pattern = "|".join(
        f"(?:{prefix}){value}" if prefix else value
        for _, value, prefix in ENTITY_FORMATS
    )
    names_pattern = F.when(
        names != "", F.concat(F.lit(r"|(?=\p{Lu})(?iu:"), names, F.lit(f"){_END}"))
    ).otherwise("")
    return F.concat(F.lit(f"{_START}(?:{formats_pattern}"), names_pattern, F.lit(")"))


def classify_mention(mention: Column, pools: NamePools) -> Column:
    """Classify a mention, returning a struct of its entity ``kind`` and ``lead`` prefix."""

    def build_struct(kind: str, prefix: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), prefix.alias("lead"))

    patterns = [
        (kind, rf"\A({prefix}){value}\z") for kind, value, prefix in ENTITY_FORMATS
    ]
    cases = [
        F.when(
            mention.rlike(pattern),
            build_struct(kind, F.regexp_extract(mention, pattern, 1)),
        )
        for kind, pattern in patterns
    ]
    is_given_name = F.lower(mention).isin(
        [name.lower() for pool in pools.values() for name in pool]
    )
    return F.coalesce(
        *cases,
        F.when(is_given_name, build_struct(GIVEN_NAME, F.lit(""))),
        build_struct(SURNAME, F.lit("")),
    )


def normalise_entity(kind: Column, value: Column) -> Column:
    """Return an entity's canonical form, normalising case, separators or gendered suffixes according to its kind."""
    return (
        F.when(kind == SURNAME, F.regexp_replace(F.lower(value), GENDERED_ENDING, ""))
        .when(kind.isin(GIVEN_NAME, EMAIL, IP_ADDRESS), F.lower(value))
        .otherwise(F.regexp_replace(value, r"[^\p{L}\p{N}]", ""))
    )
