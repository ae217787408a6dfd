"""Licence scan: notice phrases and identifier tags found by one Aho-Corasick pass per text.

A tag such as ``SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause``
is followed by an expression, which a shunting-yard parser puts in postfix order
and evaluates: ``or`` lets the reader choose the lighter licence, ``and`` binds to
the heavier, ``with`` names an exception that lightens the one before it.

``score`` says how strongly the licences found restrict reuse of the text, from 0
(none found, or free of conditions) to 1 (reserved or non-commercial).  Several
notices in one text all bind.  Null and empty texts have no words and no licence.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from ordersight.llm.text_bytes import LOWER, WORD_BYTES, utf8

#: Phrases that always name a licence family, and its label.
FAMILIES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Wording of notices, and the licence it stands for.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license version 2 0": "apache-2.0",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "bsd license": "bsd",
    "isc license": "isc",
    "boost software license": "bsl",
    "cc0 1 0": "cc0-1.0",
    "released into the public domain": "public-domain",
    "cc by 4 0": "cc-by-4.0",
    "cc by sa 4 0": "cc-by-sa-4.0",
    "cc by nc 4 0": "cc-by-nc-4.0",
    "cc by nd 4 0": "cc-by-nd-4.0",
    "all rights reserved": "proprietary",
}

#: How much each kind of licence restricts reuse; the longest prefix of a label decides.
WEIGHTS = {
    "cc0": 0.0, "public-domain": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.2, "bsd": 0.2, "isc": 0.2, "apache": 0.2, "bsl": 0.2, "zlib": 0.2, "cc-by": 0.2,
    "mpl": 0.5, "lgpl": 0.5, "epl": 0.5, "gpl": 0.7, "agpl": 0.8, "cc-by-sa": 0.7,
    "cc-by-nc": 1.0, "cc-by-nd": 1.0, "proprietary": 1.0,
}
UNKNOWN_WEIGHT = 0.5

TAG = "spdx license identifier"
_EXPRESSION = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)")
_TOKEN = re.compile(r"\s*([()]|[a-z0-9][a-z0-9.+-]*)")
_BINDS = {"or": 1, "and": 2, "with": 3}

_SPACED = bytes(np.where(WORD_BYTES[LOWER], LOWER, 32).astype(np.uint8))


def weight(label: str) -> float:
    return max(((len(k), w) for k, w in WEIGHTS.items() if label.startswith(k)), default=(0, UNKNOWN_WEIGHT))[1]


def postfix(expression: str) -> list[str]:
    """The lower-case expression's licences and operators in postfix order, up to where it stops making sense."""
    out: list[str] = []
    waiting: list[str] = []
    operand_next, at = True, 0
    while m := _TOKEN.match(expression, at):
        token = m[1]
        if (token in _BINDS or token == ")") == operand_next or (token == ")" and "(" not in waiting):
            break
        if token == "(":
            waiting.append(token)
        elif token == ")":
            while (top := waiting.pop()) != "(":
                out.append(top)
        elif token in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[token]:
                out.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            out.append(token)
            operand_next = False
        at = m.end()
    if operand_next and waiting and waiting[-1] in _BINDS:
        waiting.pop()
    return out + [x for x in reversed(waiting) if x != "("]


def evaluate(expression: str) -> tuple[set[str], float]:
    """The licences an expression names, and how much it restricts reuse."""
    labels: set[str] = set()
    values: list[tuple[str, float]] = []
    for token in postfix(expression.lower()):
        if token not in _BINDS:
            values.append((token, weight(token)))
            continue
        if len(values) < 2:
            continue
        right, left = values.pop(), values.pop()
        labels |= {left[0]} | ({right[0]} if token != "with" else set())
        values.append({"or": min(left, right, key=lambda v: v[1]), "and": max(left, right, key=lambda v: v[1]), "with": (left[0], left[1] / 2)}[token])
    labels |= {name for name, _ in values}
    return labels, max((v for _, v in values), default=0.0)


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in {*FAMILIES, *NOTICES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


_RESULT = "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, score double"


def _scan_text(raw: bytes, automaton: ahocorasick.Automaton) -> tuple:
    words = raw.translate(_SPACED).split()
    text = (b" " + b" ".join(words) + b" ").decode("latin-1")
    starts, base, labels, score = [], set(), set(), 0.0
    before = counted = 0
    for end, phrase in automaton.iter(text):
        start = end - len(phrase) - 1
        if phrase in FAMILIES:
            before += text.count(" ", counted, start) if start >= counted else -text.count(" ", start, counted)
            counted = start
            starts.append(before)
            base.add(FAMILIES[phrase])
            score = max(score, weight(FAMILIES[phrase]))
        if phrase in NOTICES:
            labels.add(NOTICES[phrase])
            score = max(score, weight(NOTICES[phrase]))
        if phrase == TAG and not labels & {TAG}:
            labels.add(TAG)
    if TAG in labels:
        labels.remove(TAG)
        for m in _EXPRESSION.finditer(raw.decode("utf-8", "replace").lower()):
            named, bound = evaluate(m[1])
            labels |= named
            score = max(score, bound)
    return len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)), ",".join(sorted(base | labels)), score


def _scan_column(column: pa.Array) -> pa.Array:
    automaton = _automaton()
    data, offsets = utf8(column)
    rows = [_scan_text(data[s:e].tobytes(), automaton) for s, e in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    columns = [list(c) for c in zip(*rows, strict=True)] or [[] for _ in kinds]
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], [x.split()[0] for x in _RESULT.split(", ")])


def scan(text: Column | str) -> Column:
    """A struct per whole text.

    ``n_words``; ``n_base``, the places where a family phrase stands, with the word
    numbers of the first and last; ``base_labels``, the families named; ``labels``,
    with those from notices and expressions; ``score``, how much they restrict reuse.
    """
    return F.arrow_udf(_scan_column, _RESULT)(text)
