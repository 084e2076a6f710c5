"""Scan of texts for licence notices and identifier tags."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence, and its label.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
#: Further notice phrases.
NOTICES = {
    "affero general public license": "agpl", "lesser general public license": "lgpl", "mozilla public license": "mpl",
    "eclipse public license": "epl", "bsd license": "bsd", "isc license": "isc", "boost software license": "boost",
    "redistribution and use in source and binary forms": "bsd", "permission is hereby granted free of charge": "mit",
    "creative commons": "cc", "cc by": "cc", "cc0": "cc0", "public domain": "public-domain", "all rights reserved": "proprietary",
}
#: Start of an identifier and its label.
IDENTIFIERS = {
    "mit": "mit", "apache": "apache", "gpl": "gpl", "lgpl": "lgpl", "agpl": "agpl", "mpl": "mpl", "epl": "epl",
    "bsd": "bsd", "0bsd": "bsd", "isc": "isc", "bsl": "boost", "cc": "cc", "cc0": "cc0", "unlicense": "public-domain",
}
#: Labels whose terms allow reuse without obligations on derived works.
PERMISSIVE = frozenset({"mit", "apache", "bsd", "isc", "boost", "cc0", "public-domain"})

TAG = "spdx license identifier"
_TAG_LINE = re.compile(r"(?i)spdx-license-identifier\s*:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_RANK = {"or": 1, "and": 2, "with": 3}
#: Lower-cases A-Z, keeps letters, digits and bytes above ASCII, and turns the rest into spaces.
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def label_of(identifier: str) -> str:
    """Label of a licence identifier: by its part before the first hyphen."""
    head = identifier.lower().split("-")[0]
    return IDENTIFIERS.get(head, identifier.lower())


def evaluate(expression: str, allowed: Collection[str] = PERMISSIVE) -> tuple[bool, set[str]] | None:
    """Evaluates a licence expression by the shunting-yard method.

    Returns whether its terms can be met with ``allowed`` labels only, and all
    labels it names; ``or`` needs one side, ``and`` both, and ``with`` adds an
    exception to the licence before it, which keeps its label. Binds in the
    order with, and, or. The expression ends where its grammar does, so a
    comment may follow. None if no licence stands at its start.
    """
    values: list[tuple[bool, set[str]]] = []
    waiting: list[str] = []

    def apply() -> None:
        operator, right, left = waiting.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(left)
        else:
            met = left[0] or right[0] if operator == "or" else left[0] and right[0]
            values.append((met, left[1] | right[1]))

    operand_next = True
    for token in _TOKEN.findall(expression):
        word = token.lower()
        if operand_next:
            if token == "(":
                waiting.append(token)
            elif token == ")" or word in _RANK:
                return None
            else:
                label = label_of(token)
                values.append((label in allowed, {label}))
                operand_next = False
        elif token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif word in _RANK:
            while waiting and waiting[-1] != "(" and _RANK[waiting[-1]] >= _RANK[word]:
                apply()
            waiting.append(word)
            operand_next = True
        else:
            break
    if operand_next or "(" in waiting:
        return None
    while waiting:
        apply()
    return values[0]


def automaton(phrases: Collection[str]) -> ahocorasick.Automaton:
    """Aho-Corasick automaton that finds the phrases as whole words."""
    found = ahocorasick.Automaton()
    for phrase in phrases:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_text(text: str | None, search: ahocorasick.Automaton, names: Mapping[str, str], notices: Mapping[str, str]) -> dict:
    """Result of one text; see ``license_scan``."""
    text = text or ""
    words = text.encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split(b" ")
    words = [word for word in words if word]
    line = f" {b' '.join(words).decode('latin-1')} "
    base, labels, places, tagged, permitted = set(), set(), [], False, None
    for end, phrase in search.iter(line):
        if phrase in names:
            base.add(names[phrase])
            places.append(line.count(" ", 0, end - len(phrase)) - 1)
        elif phrase == TAG:
            tagged = True
        else:
            labels.add(notices[phrase])
    score = 0.75 if labels else 0.5 if base else 0.0
    if tagged:
        for match in _TAG_LINE.finditer(text):
            if terms := evaluate(match[1]):
                permitted = terms[0] if permitted is None else permitted and terms[0]
                labels |= terms[1]
                score = 1.0
    return {
        "n_words": len(words), "n_base": len(places), "first_word": min(places, default=None), "last_word": max(places, default=None),
        "base_labels": ",".join(sorted(base)), "labels": ",".join(sorted(base | labels)), "score": score, "permitted": permitted,
    }


def license_scan(docs: DataFrame, names: Mapping[str, str] = NAMES, notices: Mapping[str, str] = NOTICES) -> DataFrame:
    """Finds licences in every whole text of ``docs(doc_id, text)``.

    Words are runs of ASCII letters and digits and of characters above ASCII,
    A-Z lower-cased. Returns per row ``doc_id, n_words``; ``n_base``,
    ``first_word`` and ``last_word`` (number, smallest and largest start of
    the places where a phrase of ``names`` stands); ``base_labels`` of these;
    ``labels`` with those of notices and identifier tags added; ``score``, how
    explicit the statement is (1 a tag with a valid expression, 0.75 a notice,
    0.5 a name only, 0 none); ``permitted``, whether the terms of all tags can
    be met with permissive licences, NULL without a tag. NULL text is empty.
    """
    phrases = {*names, *notices, TAG}
    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, permitted boolean"
    types = pa.schema([
        ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
        ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()), ("permitted", pa.bool_()),
    ])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = automaton(phrases)
        for batch in batches:
            rows = [scan_text(text.as_py(), search, names, notices) for text in batch.column(1)]
            found = pa.RecordBatch.from_pylist(rows, types)
            yield pa.RecordBatch.from_arrays([batch.column(0), *found.columns], ["doc_id", *types.names])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(scan, schema)
