"""Find licences in texts: notice phrases, identifier tags and the expressions behind them.

Aho-Corasick automata find all phrases in one pass over the normalised words, and all tags in one
pass over the text. Behind an identifier tag stands a licence expression, which a shunting-yard parser turns
into postfix order and evaluates.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from spikewatch.llm.texts import id_and_text, map_texts

#: Phrases counted as base places, and their labels.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Further notices.
NOTICE_PHRASES = {
    "gnu general public license version 3": "gpl-3",
    "gnu general public license version 2": "gpl-2",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "mozilla public license version 2": "mpl-2",
    "creative commons attribution sharealike": "cc-by-sa",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person": "mit",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
TAG = "spdx-license-identifier:"
#: Label of an identifier by the name of its family, which a version or a variant may follow.
IDENTIFIERS = {
    "mit": "mit", "apache-2": "apache-2", "cc-by-nc": "cc-by-nc", "cc-by-sa": "cc-by-sa", "cc-by-nd": "cc-by-nd",
    "gpl-3": "gpl-3", "gpl-2": "gpl-2", "lgpl": "lgpl", "agpl-3": "agpl-3", "mpl-2": "mpl-2", "bsd": "bsd",
    "unlicense": "unlicense", "isc": "isc", "zlib": "zlib", "cc0": "cc0", "cc-by": "cc-by", "epl": "epl", "eupl": "eupl",
    "bsl": "bsl", "ofl": "ofl", "wtfpl": "wtfpl", "artistic": "artistic", "cddl": "cddl", "postgresql": "postgresql",
}
#: Labels whose terms ask for little more than attribution.
PERMISSIVE = frozenset({"mit", "apache-2", "bsd", "unlicense", "isc", "zlib", "cc0", "bsl", "wtfpl", "postgresql"})
PRECEDENCE = {"or": 1, "and": 2, "with": 3}
#: Bytes of a UTF-8 text as words need them: A-Z lowered, other ASCII but digits and letters blank.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)
#: Confidence: a parsed expression, a notice phrase.
TAG_SCORE, PHRASE_SCORE = 1.0, 0.9


def postfix(expression: str) -> list[str] | None:
    """The expression in postfix order (shunting-yard); None if it is malformed.

    Prose may follow it. An operator before a word that is no licence belongs to the prose.
    """
    output, waiting, operand_next = [], [], True
    for token in re.findall(r"[()]|[a-z0-9.+-]*[a-z0-9+]|\S", expression.lower()):
        if token in PRECEDENCE:
            if operand_next:
                return None
            while waiting and waiting[-1] != "(" and PRECEDENCE[waiting[-1]] >= PRECEDENCE[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif token == "(":
            if not operand_next:
                break
            waiting.append(token)
        elif token == ")":
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if operand_next or not waiting:
                return None
            waiting.pop()
        elif operand_next and (label_of(token) or waiting[-1:] == ["with"] and "exception" in token):
            output.append(token)
            operand_next = False
        else:
            if operand_next and output and waiting[-1] != "(":
                waiting.pop()
                operand_next = False
            break
    if operand_next or "(" in waiting:
        return None
    return output + waiting[::-1]


def label_of(identifier: str) -> str | None:
    """Label of the longest family that the identifier belongs to; None if it is no known licence."""
    parts = re.split(r"(?=[-.+])", identifier)
    families = ("".join(parts[:n]) for n in range(len(parts), 0, -1))
    return next((IDENTIFIERS[f] for f in families if f in IDENTIFIERS), None)


def evaluate(expression: str) -> tuple[set[str], bool] | None:
    """Labels named in the expression, and whether it can be met with permissive terms alone.

    ``or`` needs one permissive side and ``and`` both; an exception behind ``with`` only adds
    permissions and names no licence.
    """
    order = postfix(expression)
    if order is None:
        return None
    stack: list[tuple[set[str], bool]] = []
    for token in order:
        if token not in PRECEDENCE:
            label = label_of(token)
            stack.append(({label}, label in PERMISSIVE))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(left)
        elif token == "or":
            stack.append((left[0] | right[0], left[1] or right[1]))
        else:
            stack.append((left[0] | right[0], left[1] and right[1]))
    return stack[0]


@lru_cache(maxsize=1)
def automaton() -> ahocorasick.Automaton:
    """Matches space-led and space-ended phrases, so only whole words count."""
    found = ahocorasick.Automaton()
    for phrase, label in (NOTICE_PHRASES | BASE_PHRASES).items():
        found.add_word(f" {phrase} ", (len(phrase) + 2, label, phrase in BASE_PHRASES))
    found.make_automaton()
    return found


@lru_cache(maxsize=1)
def tags() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    found.add_word(TAG, len(TAG))
    found.make_automaton()
    return found


def scan_text(text: str) -> tuple:
    """``n_words, n_base, first_word, last_word, base_labels, labels, score, permissive``."""
    octets = text.encode()
    words = octets.translate(WORD_BYTES).split()
    # Latin-1 gives each byte a character of its own; the phrases are ASCII.
    joined = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, score, permissive = [], set(), set(), 0.0, None
    word, counted = 0, 0
    for end, (length, label, is_base) in sorted(automaton().iter(joined), key=lambda hit: hit[0] - hit[1][0]):
        labels.add(label)
        score = PHRASE_SCORE
        if is_base:
            start = end - length + 1
            word += joined.count(" ", counted, start)
            counted = start
            starts.append(word)
            base.add(label)
    lowered = text.lower()
    for end, _ in tags().iter(lowered):
        line_end = lowered.find("\n", end)
        if result := evaluate(lowered[end + 1 : line_end if line_end >= 0 else len(lowered)]):
            labels |= result[0]
            permissive = result[1] if permissive is None else permissive and result[1]
            score = TAG_SCORE
    return (
        len(words), len(starts), min(starts, default=None), max(starts, default=None),
        ",".join(sorted(base)), ",".join(sorted(labels)), score, permissive,
    )


COLUMNS = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string,"
    " score double, permissive boolean"
)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Licences found in every text.

    Words are runs of digits, letters and non-ASCII characters, A-Z lowered. ``n_base`` counts all
    places of the base phrases, ``first_word`` and ``last_word`` are their outermost word
    positions. ``labels`` adds further notices and the identifiers of parsed expressions;
    ``permissive`` says whether all expressions can be met with permissive terms (null without
    one). ``score`` is 1 with an expression, 0.9 with a notice phrase, else 0. A null text counts
    as empty; each row gets a row, also where ids repeat or are null; other columns are not read.
    """
    names = [c.split()[0] for c in COLUMNS.split(", ")]

    def work(doc_ids: list, texts: list) -> dict[str, list]:
        found = zip(*map(scan_text, texts), strict=True) if texts else [[] for _ in names]
        return {"doc_id": doc_ids} | dict(zip(names, found, strict=True))

    return map_texts(id_and_text(docs), work, f"doc_id bigint, {COLUMNS}")
