"""Normalization and blocking keys for fuzzy matching of names and emails."""

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    expr,
    lower,
    regexp_replace,
    reverse,
    split,
    translate,
    trim,
)

# Accented Latin letters and their ASCII equivalents.
ACCENTED_LETTERS = "".join(
    letter
    for letter in map(chr, range(0xC0, 0x250))
    if unicodedata.normalize("NFD", letter)[0] in string.ascii_lowercase
)
UNACCENTED_LETTERS = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in ACCENTED_LETTERS
)

TYPO_BLOCK_SIZE = 32


def email_key(email: Column | str) -> Column:
    """Normalize an email by trimming spaces and lowercasing ASCII letters only."""
    return translate(trim(email), string.ascii_uppercase, string.ascii_lowercase)


def name_variants(name: Column | str) -> Column:
    """Return an array of the name in original and reversed word order, to match "family, given".

    The name is lowercased and stripped of accents, punctuation and quoted nicknames.
    """
    normalized = regexp_replace(
        translate(lower(name), ACCENTED_LETTERS, UNACCENTED_LETTERS),
        r'"[^"]*"|\p{Mn}',
        "",
    )
    words = array_remove(split(normalized, r"[^\p{L}\p{M}\p{N}]+"), "")
    return array(array_join(words, " "), array_join(reverse(words), " "))


def typo_blocking_keys(text: str) -> Column:
    """Return an array of blocking keys such that strings one typo apart share at least one.

    The keys are hashes of the full string and of each single-character deletion, which covers
    deletions, insertions, substitutions and transpositions. Digits are never deleted, because
    strings that differ in a number usually refer to different things.

    The string is hashed in blocks. A deletion leaves earlier blocks unchanged and shifts later
    ones by one character, so each variant rehashes one block instead of the whole string.
    """

    def hash_block(block: str, index: str) -> str:
        return f"if({block} = '', 0L, xxhash64({index}, {block}))"

    def xor_all(hashes: str) -> str:
        return f"aggregate({hashes}, 0L, (x, y) -> x ^ y)"

    size = TYPO_BLOCK_SIZE
    block_indices = f"sequence(0, int(length({text}) div {size}))"
    chunks = (
        f"transform({block_indices}, n -> substr({text}, n * {size} + 1, {size + 1}))"
    )
    unshifted = hash_block(f"left(s, {size})", "n")
    shifted = hash_block("substr(s, 2)", "n")
    blocks = f"transform({chunks}, (s, n) -> struct(s, {unshifted} AS own, {shifted} AS shifted))"
    rest_hash = xor_all(
        "transform(blocks, (o, m) -> if(m < n, o.own, if(m > n, o.shifted, 0L)))"
    )
    positions = f"filter(sequence(1, {size}), p -> NOT contains('{string.digits}', substr(b.s, p, 1)))"
    deletion_hash = hash_block("concat(left(b.s, p - 1), substr(b.s, p + 1))", "n")
    variants = f"""flatten(transform(
        transform(blocks, (b, n) -> struct(b.s, {rest_hash} AS others)),
        (b, n) -> transform({positions}, p -> b.others ^ {deletion_hash})))"""
    keys = f"array_distinct(array_append({variants}, {xor_all('blocks.own')}))"
    return expr(f"transform(array({blocks}), blocks -> {keys})[0]")
