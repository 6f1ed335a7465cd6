"""Pseudonymisation of personal data with realistic surrogates that keep the text natural.

A surrogate is derived from a keyed hash of the entity, so every mention of an entity in the corpus gets the
same one. It preserves the entity's kind, script, gender and format. Candidates that collide with a real entity
or with each other are regenerated, so distinct entities stay distinct. Only native DataFrame operations are
used, so no Python runs on the executors.
"""

from __future__ import annotations

import hashlib
import hmac
import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablegate.core.joins import lookup
from tablegate.core.scratch import ScratchSpace, keep
from tablegate.core.session import union_all
from tablegate.llm import entities
from tablegate.llm.columns import temp_column_name, with_struct_fields
from tablegate.llm.entities import (
    CARD,
    EMAIL,
    GIVEN_NAME,
    IP_ADDRESS,
    SURNAME,
    NamePools,
)
from tablegate.llm.screens import screen

ENTITY_KEYS = ["kind", "identity"]

# After this many collisions a format is treated as saturated, and each retry generates a longer candidate.
FORMAT_PRESERVING_ATTEMPTS = 8
MAX_ATTEMPTS = 64

# Each character is replaced by one from the same alphabet.
CYRILLIC = "абвгдеёжзийклмнопрстуфхцчшщъыьэюя"
GREEK = "αάβγδεέζηήθιίκλμνξοόπρστυύφχψωώ"
LOWERCASE_ALPHABETS = [string.ascii_lowercase, CYRILLIC, GREEK]
ALPHABETS = [string.digits, *LOWERCASE_ALPHABETS, *map(str.upper, LOWERCASE_ALPHABETS)]
HEX_ALPHABETS = [string.digits, "abcdef", "ABCDEF"]

# The consonants, vowels and final consonants of synthetic surnames, by script.
SYLLABLE_LETTERS = {
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу", "длмрт"),
    "Greek": ("βγδζκλμνπρστ", "αειο", "δλμρτ"),
    "Latin": ("bdfghklmnprstvw", "aeiou", "dlmnrt"),
}


def replace_personal_data(
    docs: DataFrame,
    key: str,
    given_names: NamePools = entities.GIVEN_NAMES,
    text_col: str = "text",
    count: str = "n_entities",
) -> DataFrame:
    """Replace the names, emails, phone, card and social security numbers, IP addresses and secrets in ``text_col``.

    Adds the number of replaced mentions in the column named by ``count``. All other content is preserved, so
    null, empty and clean texts are unchanged. Every row is kept, and duplicate rows get the same result.
    Surrogates are deterministic for a given ``key`` and corpus. Anyone with access to the key or the query
    plans can test guesses at the original values.
    """
    row_key = temp_column_name()
    edit_col = temp_column_name()
    # In the join key, the id distinguishes duplicate texts and the text distinguishes duplicate ids.
    keyed = docs.withColumn(
        row_key,
        F.unhex(
            F.md5(
                F.concat_ws(":", F.col("doc_id").cast("string"), F.xxhash64(text_col))
            )
        ),
    )
    with ScratchSpace(docs.sparkSession, "personal-data") as scratch:
        mentions = scratch.save(
            _find_mentions(
                keyed.select(row_key, text_col).toDF("row", "text"), given_names
            )
        )
        with_surrogates = lookup(
            mentions,
            assign_surrogates(mentions, key, given_names, scratch),
            ENTITY_KEYS,
        )
        sorted_edits = F.sort_array(
            F.collect_set(
                F.struct(
                    "position", F.concat("lead", _format_surrogate()).alias("text")
                )
            )
        )
        edit_struct = F.struct(
            F.max("names").alias("names"), sorted_edits["text"].alias("texts")
        )
        edits = keep(
            with_surrogates.groupBy("row").agg(edit_struct.alias("edit")), "surrogates"
        ).toDF(row_key, edit_col)

    names = F.col(edit_col)["names"]
    replacements = F.col(edit_col)["texts"]
    rewritten = _interleave(
        F.split(text_col, entities.mention_pattern(names)), replacements
    )
    output_cols = {
        text_col: F.when(replacements.isNull(), F.col(text_col)).otherwise(rewritten),
        count: F.when(replacements.isNull(), 0)
        .otherwise(F.size(replacements))
        .cast("long"),
    }
    candidate_docs, clean_docs = screen(keyed, edits, row_key)
    edited_docs = (
        candidate_docs.join(edits, row_key, "left")
        .withColumns(output_cols)
        .drop(edit_col)
    )
    return (
        clean_docs.withColumn(count, F.lit(0).cast("long"))
        .unionByName(edited_docs)
        .drop(row_key)
    )


def assign_surrogates(
    mentions: DataFrame, key: str, given_names: NamePools, scratch: ScratchSpace
) -> DataFrame:
    """Assign a unique ``surrogate`` to each ``kind`` and ``identity``. The result is backed by ``scratch``.

    Given names are permuted within their pool. No other surrogate matches an entity in the corpus. When
    entities generate the same candidate, it is assigned to the lowest ``identity``.
    """
    entity_df = scratch.save(mentions.select(*ENTITY_KEYS).distinct())
    permuted = _name_permutation(key, given_names)[F.col("identity")]
    assigned = [
        entity_df.where(F.col("kind") == GIVEN_NAME).withColumn("surrogate", permuted)
    ]
    pending = entity_df.where(F.col("kind") != GIVEN_NAME)
    reserved = entity_df.toDF("kind", "surrogate")
    seed = hmac_sha256(key, F.concat_ws(":", "attempt", *ENTITY_KEYS))
    candidate = _generate_surrogate()
    for attempt in range(MAX_ATTEMPTS):
        seeded = pending.withColumn("attempt", F.lit(attempt)).withColumn("seed", seed)
        available = seeded.select(*ENTITY_KEYS, candidate.alias("surrogate")).join(
            reserved, reserved.columns, "left_anti"
        )
        accepted = scratch.save(
            available.groupBy(*reserved.columns).agg(
                F.min("identity").alias("identity")
            )
        )
        assigned.append(accepted)
        pending = scratch.save(pending.join(accepted, ENTITY_KEYS, "left_anti"))
        if pending.isEmpty():
            return union_all(assigned)
        reserved = reserved.union(accepted.select(*reserved.columns))
    raise RuntimeError(
        "Some entities got no surrogate, since nearly all values of their kind are taken."
    )


def _find_mentions(docs: DataFrame, given_names: NamePools) -> DataFrame:
    with_names = docs.withColumn(
        "names", entities.extract_name_words(F.col("text"), given_names)
    )
    matches = F.regexp_extract_all("text", entities.mention_pattern(F.col("names")), 0)
    mentions = with_names.select(
        "row", "names", F.posexplode(matches).alias("position", "mention")
    )
    classified = with_struct_fields(
        mentions,
        entities.classify_mention(F.col("mention"), given_names),
        ["kind", "lead"],
    )
    return (
        classified.withColumn("value", F.substr("mention", F.length("lead") + 1))
        .withColumn(
            "identity", entities.normalise_entity(F.col("kind"), F.col("value"))
        )
        .withColumn("names", F.when(F.col("position") == 0, F.col("names")))
        .drop("mention")
    )


def _format_surrogate() -> Column:
    """Format an entity's surrogate to match the case, suffix and separators of the mention."""
    kind = F.col("kind")
    value = F.col("value")
    surrogate = F.col("surrogate")
    suffix = F.when(
        kind == SURNAME, F.regexp_extract(F.lower(value), entities.GENDERED_ENDING, 0)
    ).otherwise("")
    word = F.concat(surrogate, suffix)
    separators = F.split(value, r"[\p{L}\p{N}]")
    return (
        F.when(
            ~kind.isin(GIVEN_NAME, SURNAME, EMAIL, IP_ADDRESS),
            _interleave(separators, F.split(surrogate, "")),
        )
        .when(value == F.upper(value), F.upper(word))
        .when(kind == EMAIL, word)
        .otherwise(F.initcap(word))
    )


def _interleave(segments: Column, replacements: Column) -> Column:
    return F.array_join(
        F.zip_with(
            segments, replacements, lambda left, right: F.concat_ws("", left, right)
        ),
        "",
    )


def hmac_sha256(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA-256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    padded_key = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    inner_key, outer_key = (
        F.lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    return F.sha2(
        F.concat(
            outer_key, F.unhex(F.sha2(F.concat(inner_key, message.cast("binary")), 256))
        ),
        256,
    )


def _name_permutation(key: str, pools: NamePools) -> Column:
    """Build a map from each given name to the next one in its pool, ordered cyclically by keyed hash."""
    mapping = {}
    for pool in pools.values():
        names = {name.lower() for name in pool} - set(mapping)
        if len(names) < 2:
            raise ValueError(
                "Each pool needs at least two given names that no other pool has."
            )
        cycle = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        mapping |= dict(zip(cycle, cycle[1:] + cycle[:1], strict=True))
    return F.map_from_arrays(F.lit(list(mapping)), F.lit(list(mapping.values())))


def _generate_surrogate() -> Column:
    """Generate a candidate surrogate for the row's entity from its ``seed``."""
    kind, identity = F.col("kind"), F.col("identity")
    extra_attempts = F.greatest(
        F.col("attempt") - FORMAT_PRESERVING_ATTEMPTS + 1, F.lit(0)
    )
    tld = F.regexp_extract(identity, r"\.[^.]*\z", 0)
    mailbox_and_host = F.concat(
        F.repeat(F.lit("a"), extra_attempts),
        F.regexp_replace(identity, r"\.[^.]*\z", ""),
    )
    return (
        F.when(kind == SURNAME, _generate_surname(identity, extra_attempts))
        .when(kind == EMAIL, F.concat(_scramble(mailbox_and_host), tld))
        .when(kind == IP_ADDRESS, _generate_ip_address(identity, extra_attempts))
        .when(kind == CARD, _generate_card_number(identity))
        .otherwise(_scramble(F.concat(identity, F.repeat(F.lit("0"), extra_attempts))))
    )


def _random_index(position: Column, n_choices: Column) -> Column:
    return F.pmod(F.xxhash64("seed", position), n_choices).cast("int")


def _random_char(alphabet: Column, position: Column) -> Column:
    return F.substr(alphabet, _random_index(position, F.length(alphabet)) + 1, F.lit(1))


def _scramble(template: Column) -> Column:
    """Replace each letter and digit with one from the same alphabet. Hexadecimal text stays hexadecimal."""
    alphabets = F.when(
        template.rlike(r"\A\p{XDigit}+\z"), F.lit(HEX_ALPHABETS)
    ).otherwise(F.lit(ALPHABETS))

    def scramble_with(bound_alphabets: Column) -> Column:
        def replace_char(char: Column, position: Column) -> Column:
            char_alphabet = F.get(
                F.filter(bound_alphabets, lambda alphabet: F.contains(alphabet, char)),
                0,
            )
            fallback_alphabet = F.when(
                char.rlike(r"[\p{L}\p{N}]"), string.ascii_lowercase
            )
            return _random_char(
                F.coalesce(char_alphabet, fallback_alphabet, char), position
            )

        return F.array_join(F.transform(F.split(template, ""), replace_char), "")

    # Bind the alphabets to a lambda variable so they are not re-evaluated for each character.
    return F.transform(F.array(alphabets), scramble_with)[0]


def _generate_surname(stem: Column, extra_syllables: Column) -> Column:
    """Generate a surname of alternating consonants and vowels, matching the stem's script and approximate length."""
    by_script = [
        F.when(stem.rlike(rf"\p{{Is{script}}}"), F.lit(list(charsets)))
        for script, charsets in SYLLABLE_LETTERS.items()
    ]
    charsets = F.coalesce(*by_script, F.lit(list(SYLLABLE_LETTERS["Latin"])))
    last_idx = 2 * (
        F.greatest((F.length(stem) / 2).cast("int"), F.lit(2)) + extra_syllables
    )
    positions = F.sequence(F.lit(0), last_idx)
    letters = F.transform(
        positions,
        lambda i: _random_char(charsets[F.when(i == last_idx, 2).otherwise(i % 2)], i),
    )
    return F.array_join(letters, "")


def _generate_ip_address(address: Column, extra_attempts: Column) -> Column:
    """Generate an IP address with the same digit count per octet, or any address once that format is saturated."""

    def replace_octet(octet: Column, position: Column) -> Column:
        n_digits = F.when(extra_attempts == 0, F.length(octet)).otherwise(0)
        min_value = F.lit([0, 0, 10, 100])[n_digits]
        n_choices = F.lit([256, 10, 90, 156])[n_digits]
        return (min_value + _random_index(position, n_choices)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), replace_octet), ".")


def _generate_card_number(digits: Column) -> Column:
    """Generate a card number with the same first digit and length, and a valid Luhn check digit."""
    payload = F.concat(F.left(digits, F.lit(1)), _scramble(F.substr(digits, F.lit(3))))
    doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.reverse(F.split(payload, "")).try_cast("array<int>")
    terms = F.transform(
        reversed_digits,
        lambda digit, i: F.when(i % 2 == 0, doubled[digit]).otherwise(digit),
    )
    check_digit = F.pmod(
        -F.aggregate(terms, F.lit(0), lambda acc, x: acc + x), F.lit(10)
    )
    return F.concat(payload, check_digit.cast("string"))
