"""Replacing personal data by keyed surrogates of the same kind, with built-in functions only."""

from __future__ import annotations

import hmac
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    initcap,
    isnull,
    left,
    length,
    lit,
    lpad,
    overlay,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    translate,
    upper,
    when,
    xxhash64,
    zip_with,
)

from clickgrove.llm import entities
from clickgrove.llm.expressions import nested_literal, let, text_or_empty
from clickgrove.llm.rows import (
    DOCUMENT_KEY,
    document_key,
    checkpoint_step,
    enrich_documents,
)

MAX_ATTEMPTS = 64
# After this many collisions a format is taken to be crowded, and is widened where it can be.
_STRICT_ATTEMPTS = 6

# The consonants and vowels that invented words are made of.
_LETTERS = {
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζκλμνπρτφ", "αεηιο"),
    "Latin": ("bcdfghjklmnpqrstvwxz", "aeiouy"),
}


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace in ``text`` every entity that ``entities.mentions`` finds, and add ``n_replaced`` and their ``kinds``.

    An entity gets one surrogate throughout the corpus, laid out like each of its mentions. Given names keep their
    gender and script, family names their script and gendered ending, cards and IBANs their check sums, street
    addresses their word for the street, and all else its pattern of digits, letters and punctuation. Different
    entities never share a surrogate and, given names apart, no surrogate is an entity of the corpus. The same ``key``
    and corpus give the same result. Keep the key secret, and note that it shows in query plans.

    Texts of any length are searched whole. One without personal data, also a null or empty one, stays as it is.
    Null ids and repeated rows are treated like all others, columns of the added names are replaced, and an empty
    table stays empty.
    """
    found = docs.select(
        *document_key(), posexplode(entities.extract_mentions(text_or_empty("text")))
    )
    found = found.select(*DOCUMENT_KEY, "pos", "col.*").distinct()
    found = checkpoint_step(
        found.withColumn("identity", entities.identity(col("kind"), col("mention")))
    )
    replaced = found.join(assign_surrogates(found, key), ["kind", "identity"])
    in_order = sort_array(
        collect_list(struct("pos", "kind", _format_surrogate().alias("replacement")))
    )
    by_document = replaced.groupBy(*DOCUMENT_KEY).agg(in_order.alias("changes"))

    def rewritten(fact: Column) -> Column:
        changes = fact["changes"]
        gaps = entities.split_on_mentions(text_or_empty("text"))
        parts = zip_with(
            gaps,
            changes["replacement"],
            lambda gap, replacement: concat_ws("", gap, replacement),
        )
        return struct(
            when(isnull(changes), col("text"))
            .otherwise(array_join(parts, ""))
            .alias("text"),
            coalesce(array_size(changes), lit(0)).cast("bigint").alias("n_replaced"),
            coalesce(sort_array(array_distinct(changes["kind"])), array()).alias(
                "kinds"
            ),
        )

    return enrich_documents(docs, by_document, rewritten)


def assign_surrogates(found: DataFrame, key: str) -> DataFrame:
    """One ``surrogate`` per distinct ``kind`` and ``identity``.

    Every entity proposes one. A proposal fails if it is a real entity, was given out before, or is also that of a
    lesser identity, and its entity then draws again. Given names are permuted, so theirs cannot collide.
    """
    waiting = checkpoint_step(found.select("kind", "identity").distinct())
    taken = [
        waiting.filter(col("kind") != "given_name").withColumn(
            "surrogate", col("identity")
        )
    ]
    for attempt in range(MAX_ATTEMPTS):
        proposals = checkpoint_step(_propose_surrogates(waiting, key, attempt))
        free = proposals.join(
            reduce(DataFrame.unionByName, taken), ["kind", "surrogate"], "left_anti"
        )
        taken.append(
            checkpoint_step(
                free.groupBy("kind", "surrogate").agg(
                    F.min("identity").alias("identity")
                )
            )
        )
        if taken[-1].count() == waiting.count():
            return reduce(DataFrame.unionByName, taken[1:])
        waiting = checkpoint_step(
            waiting.join(taken[-1], ["kind", "identity"], "left_anti")
        )
    raise RuntimeError(
        f"After {MAX_ATTEMPTS} attempts, {waiting.count():,} entities still have no free surrogate."
    )


def _propose_surrogates(waiting: DataFrame, key: str, attempt: int) -> DataFrame:
    kind, identity, seed, scrambled = map(
        col, ("kind", "identity", "seed", "scrambled")
    )
    padding = when(kind.isin("email", "secret"), "a" * (attempt // _STRICT_ATTEMPTS))
    seeded = waiting.withColumn(
        "seed", sha2(concat_ws("\0", lit(key), kind, identity, lit(attempt)), 256)
    )
    drawn = seeded.withColumn(
        "scrambled", _scramble_text(concat_ws("", padding, identity), seed)
    )
    street_key = lit(key) if attempt < _STRICT_ATTEMPTS else seed
    surrogate = (
        when(
            kind == "given_name",
            nested_literal(_permuted_given_names(key), "map<string, string>")[identity],
        )
        .when(kind == "family_name", _generate_name(identity, seed, attempt))
        .when(kind == "ip_address", _generate_ip_address(identity, seed, attempt))
        .when(
            kind == "ipv6_address",
            overlay(scrambled, substring_index(identity, ":", 1), 1),
        )
        .when(
            kind == "street_address",
            _generate_street_address(identity, seed, street_key),
        )
        .when(
            kind == "phone",
            overlay(scrambled, _random_character("23456789", seed, lit(0)), 1),
        )
        .when(kind == "card", _generate_card_number(identity, scrambled))
        .when(kind == "iban", _generate_iban(identity, scrambled))
        .when(
            kind == "access_key",
            overlay(
                scrambled, regexp_extract(identity, f"^{entities.KEY_PREFIX}", 0), 1
            ),
        )
        .when(
            kind == "email",
            regexp_replace(scrambled, "[^.]+$", substring_index(identity, ".", -1)),
        )
        .otherwise(scrambled)
    )
    return drawn.select("kind", "identity", surrogate.alias("surrogate"))


def _format_surrogate() -> Column:
    """The surrogate with the mention's case, ending, separators and dialling prefix."""
    kind = col("kind")
    mention = col("mention")
    surrogate = col("surrogate")

    def from_the_right(character: Column, position: Column) -> Column:
        n_left = regexp_count(substr(mention, position + 1), lit("[0-9A-Z]"))
        is_replaced = character.rlike("[0-9A-Z]") & (n_left <= length(surrogate))
        return when(is_replaced, substr(surrogate, -n_left, lit(1))).otherwise(
            character
        )

    spaced = array_join(transform(split(mention, ""), from_the_right), "")
    cased = when(mention == upper(mention), upper(surrogate)).otherwise(surrogate)
    return (
        when(kind.isin("phone", "card", "national_id", "iban"), spaced)
        .when(kind.isin("email", "ipv6_address"), cased)
        .when(kind == "mac_address", replace(cased, lit(":"), substring(mention, 3, 1)))
        .when(
            kind == "family_name",
            concat(surrogate, regexp_extract(mention, entities.GENDERED_SUFFIX, 0)),
        )
        .otherwise(surrogate)
    )


def _permuted_given_names(key: str) -> dict[str, str]:
    """Each name's successor in a keyed circle of the names of its script and gender."""
    successors = {}
    for names in entities.GIVEN_NAMES.values():
        circle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        successors.update(zip(circle, circle[1:] + circle[:1]))
    return successors


def _random_index(count: Column | int, seed: Column, position: Column) -> Column:
    return pmod(xxhash64(seed, position), lit(count)).cast("int")


def _random_character(alphabet: str, seed: Column, position: Column) -> Column:
    return substr(
        lit(alphabet), _random_index(len(alphabet), seed, position) + 1, lit(1)
    )


def _scramble_text(text: Column, seed: Column) -> Column:
    """Each digit or letter redrawn within its script and case, or as Latin if the script is another. Hex stays hex."""
    alphabets = {r"\p{N}": string.digits}
    for script, (consonants, vowels) in _LETTERS.items():
        alphabets[rf"[\p{{Lu}}&&\p{{Is{script}}}]"] = (consonants + vowels).upper()
        alphabets[rf"[\p{{L}}&&\p{{Is{script}}}]"] = consonants + vowels
    alphabets[r"\p{L}"] = string.ascii_lowercase

    def redrawn(is_hex: Column) -> Column:
        def one(character: Column, position: Column) -> Column:
            hex_letter = when(
                is_hex & (character >= "a"), _random_character("abcdef", seed, position)
            )
            cases = (
                when(character.rlike(kind), _random_character(own, seed, position))
                for kind, own in alphabets.items()
            )
            return coalesce(hex_letter, *cases, character)

        return array_join(transform(split(text, ""), one), "")

    return let(text.rlike("^[0-9a-f:]+$"), redrawn)


def _generate_name(stem: Column, seed: Column, attempt: int) -> Column:
    """Alternating consonants and vowels of the stem's script: seven, and two more after every second collision."""
    positions = sequence(lit(0), lit(6 + attempt - attempt % 2))

    def spelled(consonants: str, vowels: str) -> Column:
        def letter(at: Column) -> Column:
            return when(at % 2 == 0, _random_character(consonants, seed, at)).otherwise(
                _random_character(vowels, seed, at)
            )

        return initcap(array_join(transform(positions, letter), ""))

    cases = (
        when(stem.rlike(rf"^\p{{Is{script}}}"), spelled(*letters))
        for script, letters in _LETTERS.items()
    )
    return coalesce(*cases, spelled(*_LETTERS["Latin"]))


def _generate_ip_address(address: Column, seed: Column, attempt: int) -> Column:
    """Octets of as many digits as before, or any octets once that format is crowded."""

    def redrawn(octet: Column, position: Column) -> Column:
        n_digits = length(octet) if attempt < _STRICT_ATTEMPTS else 0
        lowest = lit([0, 1, 10, 100])[n_digits]
        count = lit([256, 9, 90, 155])[n_digits]
        return (lowest + _random_index(count, seed, position)).cast("string")

    return array_join(transform(split(address, r"\."), redrawn), ".")


def _generate_street_address(
    address: Column, seed: Column, street_key: Column
) -> Column:
    """A new house number, and names that depend on ``street_key`` alone, so that neighbours stay in one street."""
    street_words = [word for words in entities.STREET_WORDS.values() for word in words]

    def redrawn(part: Column) -> Column:
        number = overlay(
            _scramble_text(part, seed), _random_character("123456789", seed, lit(0)), 1
        )
        name = _generate_name(part, sha2(concat_ws("\0", street_key, part), 256), 0)
        ending = regexp_extract(part, f"{entities.STREET_SUFFIX}$", 0)
        is_name = part.rlike(r"^\p{Lu}") & ~part.isin(street_words)
        return (
            when(part.rlike(r"^\d"), number)
            .when(is_name, concat(name, ending))
            .otherwise(part)
        )

    return array_join(
        transform(regexp_extract_all(address, lit("[^ ,-]+|."), 0), redrawn), ""
    )


def _generate_card_number(original: Column, digits: Column) -> Column:
    """The network's leading digit stays, and the last one is chosen to keep the Luhn sum."""
    body = concat(left(original, lit(1)), substr(digits, lit(3)))
    return concat(
        body,
        pmod(_luhn_sum(original) - _luhn_sum(concat(body, lit("0"))), lit(10)).cast(
            "string"
        ),
    )


def _luhn_sum(digits: Column) -> Column:
    def weighted(digit: Column, position: Column) -> Column:
        return (
            when(position % 2 == 0, digit)
            .otherwise(translate(digit, string.digits, "0246813579"))
            .cast("int")
        )

    return aggregate(
        transform(split(reverse(digits), ""), weighted),
        lit(0),
        lambda total, x: total + x,
    )


def _generate_iban(original: Column, characters: Column) -> Column:
    """The country stays, and the check digits are those of the new account (ISO 7064, modulus 97)."""

    def appended(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    country = left(original, lit(2))
    account = substr(characters, lit(5))
    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), appended
    )
    return concat(country, lpad((98 - remainder).cast("string"), 2, "0"), account)
