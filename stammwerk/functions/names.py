"""Comparable forms of company names, article names and bank accounts."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Words of a company name that only state its legal form, and 'und'.
LEGAL_FORMS = ["gmbh", "mbh", "ag", "kg", "co", "ohg", "ek", "se", "ltd", "inc", "spa", "srl", "sro", "und"]
#: German letters that are written out, composed or with a combining diaeresis.
WRITTEN_OUT = {"ä": "ae", "ö": "oe", "ü": "ue", "ß": "ss", "a\u0308": "ae", "o\u0308": "oe", "u\u0308": "ue"}
#: The shortest bank account number that is compared.
SHORTEST_ACCOUNT = 15


@lru_cache(maxsize=1)
def _accents() -> tuple[str, str]:
    """All lower-case letters with accents, and their base letters."""
    pairs = []
    for code in range(0xC0, sys.maxunicode + 1):
        letter = chr(code)
        base = unicodedata.normalize("NFD", letter)[0]
        if base != letter and unicodedata.category(letter) == "Ll" and code < 0x10000:
            pairs.append((letter, base))
    return "".join(a for a, _ in pairs), "".join(b for _, b in pairs)


def name_words(name: str | Column, without: Sequence[str] = ()) -> Column:
    """The sorted words of a name, in lower case and without accents, umlauts written out.

    Full stops vanish; every other character but letters and digits separates words.
    Words in ``without`` are left out. Null for a null name.
    """
    folded = F.lower(F.col(name) if isinstance(name, str) else name)
    for letter, plain in WRITTEN_OUT.items():
        folded = F.regexp_replace(folded, letter, plain)
    folded = F.regexp_replace(F.translate(folded, *_accents()), r"[\p{M}.]", "")
    words = F.split(folded, r"[^\p{L}\p{N}]+")
    return F.array_sort(F.filter(words, lambda word: (word != "") & ~word.isin(*without, "")))


def bank_key(account: str | Column) -> Column:
    """A bank account number in upper case with letters and digits only; null if too short."""
    kept = F.regexp_replace(F.upper(F.col(account) if isinstance(account, str) else account), "[^A-Z0-9]", "")
    return F.when(F.length(kept) >= SHORTEST_ACCOUNT, kept)
