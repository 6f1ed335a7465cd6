"""Column expressions for names and email addresses."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed email: one @, no ASCII whitespace, and a dot inside the domain.
EMAIL_PATTERN = r"^[^@\s]+@[^@\s]+\.[^@\s]+$"

# ASCII equivalents of letters with a stroke, which Unicode normalization does not decompose.
STROKED_LETTERS = {"đ": "d", "ħ": "h", "ł": "l", "ø": "o"}


def is_email(text: Column) -> Column:
    return text.rlike(EMAIL_PATTERN)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(text.rlike("[A-Z]"), lowered).otherwise(text)


def email_domain(email: Column) -> Column:
    """Return the ASCII-lowercased text after the last @, or the whole string if there is no @."""
    return ascii_lower(F.substring_index(email, "@", -1))


def lower_and_strip_accents(text: Column) -> Column:
    """Lowercase text and strip accents from Latin letters."""
    base_chars = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0xE0, 0x250)
    }
    ascii_map = {
        letter: base
        for letter, base in base_chars.items()
        if base in string.ascii_lowercase
    }
    ascii_map |= STROKED_LETTERS
    translated = F.translate(
        F.lower(text), "".join(ascii_map), "".join(ascii_map.values())
    )
    is_ascii = F.octet_length(text) == F.char_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.regexp_replace(translated, r"\p{M}", "")
    )


def name_key(name: Column) -> Column:
    """Normalize a name, ignoring case, accents, punctuation and word order: ``Lée, Ann`` becomes ``ann lee``."""
    words = F.regexp_extract_all(
        lower_and_strip_accents(name), F.lit(r"[\p{L}\p{N}]+"), 0
    )
    return F.array_join(F.sort_array(words), " ")


def mailbox_key(email: Column) -> Column:
    """Normalize an email's local part, ignoring case, punctuation and +tag: ``A.Lee+x@b.c`` becomes ``alee``."""
    local_part = F.substring_index(F.substring_index(email, "@", 1), "+", 1)
    return F.regexp_replace(lower_and_strip_accents(local_part), r"[^\p{L}\p{N}]+", "")
