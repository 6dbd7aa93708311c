"""Licence scan: notice phrases and identifier tags by Aho-Corasick, tag expressions by a shunting-yard parser."""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame, SparkSession

from vaultkit.llm.scoring import score_texts
from vaultkit.llm.tables import table
from vaultkit.llm.words import ALNUM, LOWER, Texts

#: Notice phrases (as words) and the label each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Words of the tag that introduces a licence expression.
TAG = "spdx license identifier"
#: Licences that permit reuse in closed products; used to evaluate and/or/with expressions.
PERMISSIVE = ("apache", "mit", "cc-by", "bsd", "isc", "0bsd", "unlicense", "cc0", "zlib")

_TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.ASCII)
_TOKEN = re.compile(r"[()]|[a-z0-9.+:-]+")
_BINDS = {"or": 1, "and": 2, "with": 3}
_WORDS = np.where(ALNUM[LOWER], LOWER, 0x20).astype(np.uint8).tobytes()
#: Families of licence identifiers, which stand before a version or variant.
FAMILIES = ("0bsd", "agpl", "apache", "artistic", "bsd", "bsl", "cc-by", "cc0", "epl", "gpl", "isc", "lgpl", "mit", "mpl", "unlicense", "zlib")
_FAMILY = re.compile(rf"({'|'.join(FAMILIES)})(?![a-z])")


def family(identifier: str) -> str | None:
    """Label of a licence identifier: its family without version, ``gpl-3.0-only`` being ``gpl``; None for other words."""
    found = _FAMILY.match(identifier)
    return found[1] if found else None


def postfix(expression: str) -> list[str]:
    """Reorder an and/or/with expression into postfix by the shunting-yard algorithm.

    Reading stops at the first token that cannot continue the expression, such
    as prose after the identifier; an unclosed bracket closes at the end.
    """
    out: list[str] = []
    stack: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(expression):
        if operand_next:
            if token == "(":
                stack.append(token)
            elif token in _BINDS or token == ")":
                break
            else:
                out.append(token)
                operand_next = False
        elif token in _BINDS:
            while stack and stack[-1] != "(" and _BINDS[stack[-1]] >= _BINDS[token]:
                out.append(stack.pop())
            stack.append(token)
            operand_next = True
        elif token == ")" and "(" in stack:
            while (top := stack.pop()) != "(":
                out.append(top)
        else:
            break
    while stack and operand_next and stack[-1] != "(":
        stack.pop()  # an operator without its right side
        operand_next = False
    return out + [x for x in reversed(stack) if x != "("]


def evaluate(expression: str, allowed: tuple[str, ...] = PERMISSIVE) -> tuple[set[str], bool | None]:
    """Labels named by an expression, and whether the allowed licences satisfy it (None if it names none).

    Words that are no licence identifier, such as prose after the tag, get no label and satisfy nothing.
    """
    labels: set[str] = set()
    values: list[bool] = []
    for token in postfix(expression):
        if token in _BINDS:
            if len(values) < 2:
                continue
            right, left = values.pop(), values.pop()
            values.append({"or": left or right, "and": left and right, "with": left}[token])
        elif "-exception" in token:
            values.append(True)  # an exception adds rights, so it never forbids
        else:
            label = family(token)
            labels |= {label} - {None}
            values.append(label in allowed)
    return labels, values[-1] if labels else None


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase, label in [*PHRASES.items(), (TAG, None)]:
        found.add_word(f" {phrase} ", (len(phrase.split()), label))
    found.make_automaton()
    return found


def scan(texts: Texts) -> dict[str, list]:
    """Scan whole texts; see :func:`license_notices` for the columns."""
    automaton = _automaton()
    out: dict[str, list] = {k: [] for k in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "permissive", "score")}
    raw = texts.data.tobytes()
    for a, b in zip(texts.bounds[:-1].tolist(), texts.bounds[1:].tolist(), strict=True):
        words = raw[a:b].translate(_WORDS).split()
        line = f" {b' '.join(words).decode('utf-8', 'replace')} "
        places, base, tagged = [], set(), False
        at = passed = 0  # words are counted on from one hit to the next
        for end, (size, label) in automaton.iter(line):
            at, passed = end, passed + line.count(" ", at, end)
            if label is None:
                tagged = True
            else:
                base.add(label)
                places.append(passed - size)
        labels, permissive = set(base), None
        if tagged:
            lowered = raw[a:b].translate(LOWER.tobytes()).decode("utf-8", "replace")
            for expression in _TAG_LINE.findall(lowered):
                named, value = evaluate(expression)
                labels |= named
                if value is not None:
                    permissive = value if permissive is None else permissive and value
        out["n_words"].append(len(words))
        out["n_base"].append(len(places))
        out["first_word"].append(min(places, default=None))
        out["last_word"].append(max(places, default=None))
        out["base_labels"].append(",".join(sorted(base)))
        out["labels"].append(",".join(sorted(labels)))
        out["permissive"].append(permissive)
        out["score"].append(1.0 if permissive is not None else 1 - 0.2 ** len(places))
    return out


def license_notices(docs: DataFrame) -> DataFrame:
    """Licence notices of every document.

    Per row: doc_id, n_words, n_base (places of notice phrases), first_word and
    last_word (their smallest and largest start; null without any), base_labels
    (from phrases), labels (also from tag expressions), permissive (whether the
    tag expressions can be met with permissive licences; null without one) and
    score (confidence that the text states a licence). Null and empty texts have
    no words; repeated rows get equal results.
    """
    return score_texts(
        docs,
        scan,
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, permissive boolean, score double",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Scan every document of a folder for licence notices."""
    return license_notices(table(spark, folder, "documents"))
