"""Detect personally identifiable information (PII) in text and normalize mentions for entity resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    coalesce,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    right,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from clickgrove.llm.expressions import let

# Common given names by script and gender. Names that are also ordinary words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amanda Amelia Angela Anna Barbara Beatriz Camille Carmen Catherine Charlotte Claire Claudia Deborah
        Elena Elizabeth Emily Emma Fatima Gabriela Hannah Isabel Jennifer Jessica Julia Karen Katharina Laura Linda
        Lisa Lucia Margaret Maria Marie Mary Melissa Michelle Monika Nancy Nathalie Olivia Patricia Priya Rebecca
        Sabine Sandra Sarah Sofia Sophie Stephanie Susan Ursula Victoria
    """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Alejandro Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Edward Fernando
        Francisco François George Giovanni Henry Jacques James Javier John Jorge Joseph Joshua Juan Jürgen Kevin
        Klaus Lukas Manuel Matthew Michael Miguel Mohammed Nicolas Oliver Pablo Paul Peter Philippe Pierre Rahul
        Richard Robert Samuel Stefan Steven Thomas Timothy William Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей".split(),
    (
        "Greek",
        "female",
    ): "Αγγελική Αικατερίνη Βασιλική Δήμητρα Ελένη Ιωάννα Κωνσταντίνα Μαρία".split(),
    (
        "Greek",
        "male",
    ): "Αθανάσιος Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}

# Honorifics that precede a family name.
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Monsieur",
    "Madame",
    "Mme",
    "Señor",
    "Señora",
    "Sra",
)

# Gendered suffixes of Russian and Greek family names. The suffix is preserved; the stem identifies the entity.
GENDERED_SUFFIX = "(?<=..)(?:(?:ов|ев|ин)а?|ский|ская|ος|ου|ης|ας|η)$"

# Access key prefixes used by common providers.
KEY_PREFIX = "(?:AKIA|ASIA|AIza|gh[pousr]_|[sr]k_live_|xox[abps]-)"

# Street types by language. German street names use a suffix instead.
STREET_WORDS = {
    "English": (
        "Street",
        "St",
        "Avenue",
        "Ave",
        "Road",
        "Rd",
        "Boulevard",
        "Blvd",
        "Lane",
        "Terrace",
    ),
    "French": ("rue", "avenue", "boulevard", "chemin", "impasse", "quai"),
    "Spanish": ("Calle", "Avenida", "Plaza", "Paseo"),
}
STREET_SUFFIX = "(?:straße|strasse|weg|gasse|allee|platz)"

_CAPITALIZED = r"(?:Ma?c|O')?\p{Lu}\p{Ll}{1,40}+"
_STREET_NAME = rf"{_CAPITALIZED}(?:[ -]{_CAPITALIZED}){{0,2}}"
_STREET_ADDRESSES = (
    rf"\d{{1,5}}+[A-Z]? {_STREET_NAME} (?:{'|'.join(STREET_WORDS['English'])})",
    rf"\d{{1,4}}+,? (?:{'|'.join(STREET_WORDS['French'])}) (?:de la |des? |du )?{_STREET_NAME}",
    rf"(?=\p{{Lu}})(?:{'|'.join(STREET_WORDS['Spanish'])}) (?:de la |del? )?{_STREET_NAME},? \d{{1,4}}",
    rf"\p{{Lu}}\p{{Ll}}{{4,40}}+ (?=\d)(?<={STREET_SUFFIX} )\d{{1,4}}[a-z]?",
)

_HEX_PAIR = r"\p{XDigit}{2}"
_HEX_GROUP = r"\p{XDigit}{1,4}+"
# Global, unique local and link-local addresses only. Others are easily confused with qualified names in source code.
_IPV6_START = r"(?:[23]\p{XDigit}{3}|(?i:f[cd]\p{XDigit}{2}|fe80))"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_DOMAIN_LABEL = r"[\p{L}\p{N}-]{1,63}+"
_GIVEN_NAME = (
    r"(?=\p{Lu})(?:"
    + "|".join(name for names in GIVEN_NAMES.values() for name in names)
    + ")"
)

# Patterns for PII types that can be recognized without context, in order of precedence.
FORMATS = {
    "email": rf"[\p{{L}}\p{{N}}][\p{{L}}\p{{N}}._%+-]{{0,63}}+@(?:{_DOMAIN_LABEL}\.){{1,8}}\p{{L}}{{2,24}}",
    "ip_address": rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6_address": rf"{_IPV6_START}(?:(?::{_HEX_GROUP}){{7}}|(?::{_HEX_GROUP}){{0,5}}:(?::{_HEX_GROUP}){{1,6}})",
    "mac_address": rf"(?=..[:-])(?<![:-]{_HEX_PAIR}[:-]){_HEX_PAIR}(?:[:-]{_HEX_PAIR}){{5}}(?![:-]{_HEX_PAIR})",
    "street_address": "|".join(_STREET_ADDRESSES),
    "card": r"\d{4}(?:\d{9,15}|(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5})",
    "national_id": r"\d{3}-\d{2}-\d{4}",
    "phone": r"(?=[+(\d])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}|\+\d(?:[ .-]?\d){9,13})",
    "iban": r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?",
    "access_key": KEY_PREFIX + r"[A-Za-z0-9_-]{16,}+",
    "given_name": _GIVEN_NAME,
}

_ASSIGNMENT = r"""[=:] ?["']?"""
_SECRET_NAME = r"""(?i:password|passwd|secret|token|api[_-]?key)["']? ?"""
_SECRET = rf"""(?<={_ASSIGNMENT})(?<={_SECRET_NAME}{_ASSIGNMENT})(?=\S{{0,8}}\p{{Alnum}})[^\s"',;]{{5,}}[^\s"',;.]"""

_BEFORE = r"(?<![\p{L}\p{N}])"
_AFTER = r"(?![\p{L}\p{N}])"
_FAMILY_NAME = (
    rf"(?=\p{{Lu}}){_BEFORE}(?:{_GIVEN_NAME}(?: \p{{Lu}}\.)?|(?:{'|'.join(TITLES)})\.?) "
    rf"(?!{_GIVEN_NAME}{_AFTER})({_CAPITALIZED}(?:-{_CAPITALIZED})?){_AFTER}"
)


def extract_mentions(text: Column) -> Column:
    """Extract all PII in the text as an array of ``(kind, mention)`` structs, in order of appearance.

    A secret is a value assigned to a name such as "password". A family name is a capitalized word after a given
    name or a title; once detected, its other occurrences in the same text are also matched.
    """

    def extract_with_family_names(family_names: Column) -> Column:
        def classify(mention: Column) -> Column:
            kinds = [
                when(mention.rlike(f"^(?:{pattern})$"), kind)
                for kind, pattern in FORMATS.items()
            ]
            kind = coalesce(
                *kinds,
                when(array_contains(family_names, mention), "family_name"),
                lit("secret"),
            )
            return struct(kind.alias("kind"), mention.alias("mention"))

        return transform(
            regexp_extract_all(text, _build_mention_pattern(family_names), 0), classify
        )

    return let(_extract_family_names(text), extract_with_family_names)


def split_on_mentions(text: Column) -> Column:
    """Split the text into the segments before, between and after the matches of ``extract_mentions``."""
    return split(text, _build_mention_pattern(_extract_family_names(text)))


def identity(kind: Column, mention: Column) -> Column:
    """Normalize a mention to an entity key shared across spacing, punctuation and inflection variants."""
    alphanumeric = regexp_replace(mention, "[^0-9A-Z]", "")
    return (
        when(kind.isin("email", "ipv6_address"), lower(mention))
        .when(kind == "mac_address", translate(lower(mention), "-", ":"))
        .when(kind == "phone", right(alphanumeric, lit(10)))
        .when(kind.isin("card", "national_id", "iban"), alphanumeric)
        .when(kind == "family_name", regexp_replace(mention, GENDERED_SUFFIX, ""))
        .otherwise(mention)
    )


def _extract_family_names(text: Column) -> Column:
    """Extract distinct family names in descending order, so that "Smith-Jones" is matched before "Smith"."""
    return sort_array(
        array_distinct(regexp_extract_all(text, lit(_FAMILY_NAME), 1)), asc=False
    )


def _build_mention_pattern(family_names: Column) -> Column:
    alternatives = concat_ws(
        "|", lit("|".join([_SECRET, *FORMATS.values()])), family_names
    )
    return concat(lit(f"{_BEFORE}(?:"), alternatives, lit(f"){_AFTER}"))
