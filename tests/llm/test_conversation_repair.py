"""Conversation repair against a plain search over all edits, on made-up conversations."""

import random
from functools import lru_cache
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from vaultkit.llm import conversation_repair as repair

FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLE = {"u": "user", "a": "assistant"}


def brute_force(rows):
    """Faults and the cheapest edits of one conversation, given as (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        end = text.rstrip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else "")
        seen.add((role, text))

    @lru_cache(None)
    def best(i, last, inserted):
        """Cost, letters and turns of the best edits from turn i on, after a turn of role ``last``."""
        found = []
        if i == len(rows) and last in ("", "a"):
            found.append((0, "", ()))
        if inserted < 3:
            new = FOLLOW[last][-1]
            cost, letters, turns = best(i, new, inserted + 1)
            found.append((cost + 3, "I" + letters, (f"{ROLE[new]}:", *turns)))
        if i < len(rows):
            _, role, text = rows[i]
            cost, letters, turns = best(i + 1, last, 0)
            found.append((cost + 4, "D" + letters, turns))
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 if faults[i] else 0
                if role[:1] and role[0] in FOLLOW[last]:
                    cost, letters, turns = best(i + 1, role[0], 0)
                    found.append((cost + extra, "K" + letters, (f"{role}:{text}", *turns)))
                new = FOLLOW[last][-1]
                cost, letters, turns = best(i + 1, new, 0)
                found.append((cost + extra + 3, "R" + letters, (f"{ROLE[new]}:{text}", *turns)))
        return min(found, default=(1 << 30, "", ()))

    cost, audit, turns = best(0, "", 0)
    numbers = [t for t, _, _ in rows if t is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, sha256("\n".join(turns).encode()).hexdigest())


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    out = {}
    for conv in range(250):
        rows, turn = [], None if conv % 9 == 0 else 0
        for i in range(rng.choice([1, 2, 3, 5, 8, 40])):
            role = rng.choice(["user", "assistant"]) if rng.random() < 0.3 else ["user", "assistant"][i % 2]
            role = rng.choice(["system", "tool", ""]) if rng.random() < 0.08 else role
            text = rng.choice(["Yes.", "No!", f"Answer {i}.", f"Question {i}?", f"cut off {i}", "", " \n"] if rng.random() < 0.5 else [f"Turn {i}. "])
            rows.append((turn, role, text))
            turn = (turn or 0) + rng.choice([1, 1, 1, 3])
        out[conv] = rows
    return out


def reports(spark, conversations):
    rows = [(c, *row, "other") for c, turns in conversations.items() for row in turns]
    docs = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string").orderBy(F.rand(2)).repartition(4)
    return {r.conv_id: tuple(r)[1:] for r in repair.repair_reports(docs).collect()}


def test_reports_equal_searching_all_edits(spark, conversations):
    got = reports(spark, conversations)
    assert got == {c: brute_force(rows) for c, rows in conversations.items()}


def test_long_conversations_in_many_parts(spark, conversations, monkeypatch):
    """Parts of a few turns: repeats, costs and states pass from part to part."""
    joined = {0: [], 1: [(i, "user", f"Only users {i}.") for i in range(50)], 2: [(i, "user", "Same.") for i in range(60)]}
    for c in (1, 2, 4, 5, 7, 8, 10, 11, 13, 14):
        joined[0] += [(len(joined[0]) + i, role, text) for i, (_, role, text) in enumerate(conversations[c])]
    joined[3] = conversations[3]
    whole = reports(spark, joined)
    cut = repair.conversation_parts

    def short_parts(rows):
        parts = cut(rows)
        size = 7
        pieces = F.explode(F.sequence(F.lit(0), F.floor((F.size("turns") - 1) / size).cast("int"))).alias("piece")
        columns = [F.slice(c, F.col("piece") * size + 1, F.lit(size)).alias(c) for c in ("turns", "roles", "texts")]
        return parts.select("*", pieces).select("conv_id", (F.col("place") * 1000 + F.col("piece")).alias("place"), F.lit(False).alias("whole"), *columns)

    monkeypatch.setattr(repair, "conversation_parts", short_parts)
    assert reports(spark, joined) == whole == {c: brute_force(rows) for c, rows in joined.items()}


def test_repaired_turns_alternate_and_nulls_are_blank(spark):
    rows = [(1, None, None, None), (1, 1, "user", "Hello."), (1, 2, "user", "Again?"), (2, 5, "assistant", None), (None, 1, "user", "Who?")]
    got = repair.repaired_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    turns = {c: [(r.turn, r.role, r.text) for r in sorted(got, key=lambda r: r.position) if r.conv_id == c] for c in (1, 2, None)}
    assert turns == {1: [(1, "user", "Hello."), (2, "assistant", "Again?")], 2: [], None: [(1, "user", "Who?"), (None, "assistant", "")]}
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair.repair_reports(empty).count() == 0
