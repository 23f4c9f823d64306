"""Licence notices and identifier tags in documents.

One Aho-Corasick automaton finds all notice phrases and identifier tags in a
single pass over the words of a text. The expression after a tag is parsed with
the shunting-yard method and evaluated: ``or`` leaves a choice, ``and`` binds to
both sides, ``with`` adds an exception to one licence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plantline.llm.batches import by_bytes

#: Notice phrases that are counted and placed, with the licence each one names.
BASE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Further phrases that only add labels.
MORE_PHRASES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl-3",
    "mozilla public license": "mpl-2",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "all rights reserved": "all-rights-reserved",
}

#: Licence identifiers in expressions, lower-case and without -only, -or-later or +, and their labels.
IDENTIFIERS = {
    "mit": "mit",
    "apache-2.0": "apache-2",
    "bsd-2-clause": "bsd",
    "bsd-3-clause": "bsd",
    "gpl-2.0": "gpl-2",
    "gpl-3.0": "gpl-3",
    "lgpl-2.1": "lgpl",
    "lgpl-3.0": "lgpl",
    "agpl-3.0": "agpl-3",
    "mpl-2.0": "mpl-2",
    "cc0-1.0": "cc0",
    "cc-by-4.0": "cc-by",
    "cc-by-sa-4.0": "cc-by-sa",
    "cc-by-nc-4.0": "cc-by-nc",
    "cc-by-nd-4.0": "cc-by-nd",
}

#: How freely a text may be reused under a licence; one not listed here counts as 0.25.
FREEDOM = {
    "cc0": 1.0,
    "mit": 1.0,
    "bsd": 1.0,
    "apache-2": 1.0,
    "cc-by": 0.9,
    "mpl-2": 0.7,
    "lgpl": 0.6,
    "cc-by-sa": 0.6,
    "gpl-2": 0.5,
    "gpl-3": 0.5,
    "agpl-3": 0.4,
    "cc-by-nd": 0.2,
    "cc-by-nc": 0.2,
    "all-rights-reserved": 0.0,
}

_TAG = " spdx license identifier "
_TAG_TEXT = re.compile(r"spdx-license-identifier\s*:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"\(|\)|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# Bytes of words stay (A-Z in lower case); all others become spaces.
_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def to_postfix(expression: str) -> list[str]:
    """Operands and operators of a licence expression in postfix order.

    Reads as far as the text is an expression, so a comment's closing marks or
    following prose do no harm; an incomplete expression gives its sound beginning.
    """
    out: list[str] = []
    stack: list[str] = []
    operand_next = True
    for match in _TOKEN.finditer(expression):
        token = match[0].lower()
        if token in _PRECEDENCE:
            if operand_next:
                break
            while stack and stack[-1] != "(" and _PRECEDENCE[stack[-1]] >= _PRECEDENCE[token]:
                out.append(stack.pop())
            stack.append(token)
            operand_next = True
        elif token == "(":
            if not operand_next:
                break
            stack.append(token)
        elif token == ")":
            if operand_next or "(" not in stack:
                break
            while stack[-1] != "(":
                out.append(stack.pop())
            stack.pop()
        else:
            if not operand_next:
                break
            out.append(token)
            operand_next = False
    if operand_next:  # an operator without its right side
        while stack and stack[-1] == "(":
            stack.pop()
        if stack:
            stack.pop()
    out.extend(op for op in reversed(stack) if op != "(")
    return out


def evaluate(expression: str) -> tuple[set[str], float | None]:
    """Labels named by a licence expression and how freely it allows reuse (None: no licence in it).

    A choice (``or``) is as free as its freest side, ``and`` as its strictest;
    an exception (``with``) leaves its licence as it is.
    """
    labels: set[str] = set()
    stack: list[tuple[str, float]] = []
    for token in to_postfix(expression):
        if token in _PRECEDENCE and len(stack) > 1:
            (_, right), (name, left) = stack.pop(), stack.pop()
            stack.append((name, left if token == "with" else max(left, right) if token == "or" else min(left, right)))
            continue
        plain = re.sub(r"(-only|-or-later|\+)$", "", token)
        label = IDENTIFIERS.get(plain, plain)
        stack.append((label, FREEDOM.get(label, 0.25)))
        if "exception" not in plain:
            labels.add(label)
    return labels, stack[-1][1] if stack else None


def _automaton(base: Mapping[str, str], more: Mapping[str, str]):
    import ahocorasick

    found = ahocorasick.Automaton()
    for phrases, is_base in ((more, False), (base, True)):
        for phrase, label in phrases.items():
            found.add_word(f" {phrase} ", (is_base, label, len(phrase.split())))
    found.add_word(_TAG, (False, None, 0))
    found.make_automaton()
    return found


def scan_text(automaton, text: str) -> tuple:
    """(n_words, n_base, first_word, last_word, base_labels, labels, score) of one text."""
    words = text.encode().translate(_WORDS).split()
    joined = f" {b' '.join(words).decode('latin-1')} "
    starts, base, labels, tagged = [], set(), set(), False
    read = passed = 0  # bytes read so far and the words that ended there
    for end, (is_base, label, length) in automaton.iter(joined):
        if label is None:
            tagged = True
            continue
        labels.add(label)
        if is_base:
            base.add(label)
            passed += joined.count(" ", read, end)
            read = end
            starts.append(passed - length)
    freedom = [FREEDOM.get(label, 0.25) for label in labels]
    for match in _TAG_TEXT.finditer(text) if tagged else ():
        named, free = evaluate(match[1])
        labels |= named
        if free is not None:
            freedom.append(free)
    first, last = (min(starts), max(starts)) if starts else (None, None)
    return len(words), len(starts), first, last, ",".join(sorted(base)), ",".join(sorted(labels)), min(freedom, default=0.0)


def scan_licenses(
    docs: DataFrame,
    base: Mapping[str, str] = BASE_PHRASES,
    more: Mapping[str, str] = MORE_PHRASES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Licences that every whole text names.

    Phrases are matched on lower-cased words of ASCII letters, digits and
    non-ASCII characters, whatever stands between them. One row per input row:
    ``doc_id``, ``n_words``, ``n_base`` (places of base phrases), ``first_word``
    and ``last_word`` (their smallest and largest first word, from 0; null
    without any), ``base_labels``, ``labels`` (comma-joined, sorted, distinct)
    and ``score``: how freely the text may be reused by its strictest notice, 0
    if it has none. A null text counts as empty. Other columns are ignored.
    """
    fields = [
        ("doc_id", docs.schema[id_col].dataType.simpleString(), None),
        ("n_words", "bigint", pa.int64()),
        ("n_base", "bigint", pa.int64()),
        ("first_word", "bigint", pa.int64()),
        ("last_word", "bigint", pa.int64()),
        ("base_labels", "string", pa.string()),
        ("labels", "string", pa.string()),
        ("score", "double", pa.float64()),
    ]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(base, more)
        for part in by_bytes(batches):
            rows = [scan_text(automaton, t or "") for t in part.column("text").to_pylist()]
            columns = [pa.array(c, f[2]) for c, f in zip(zip(*rows), fields[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), *columns], [f[0] for f in fields])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, ", ".join(f"{name} {kind}" for name, kind, _ in fields))
