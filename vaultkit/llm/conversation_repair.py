"""Repairing the order of conversations with the fewest edits.

A sound conversation may open with a system turn, and then user and assistant
turns alternate, the last one being the assistant's. The cheapest edits that
lead there are a shortest path through the turns. It is found from the end: for
every turn, the cost of the rest from each of four states.

Conversations lie sorted over the partitions, so a long one is cut into parts.
All parts start at once, from a cost vector that is a guess. What a part hands
to the one before it hardly depends on that guess: soon all paths run together,
and vectors then differ by a constant only, which changes no choice. Passes
repeat the parts whose guess was wrong in more than a constant, until none is
left. The edits are then traced from the front in the same way, part by part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultkit.llm.tables import stored

#: Turns and characters of one part of a conversation at most.
PART_TURNS = 20_000
PART_CHARACTERS = 8_000_000

DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
#: How far a conversation is: nothing yet, system turn, user turn, assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
#: The state after adding the turn that each state waits for, and the role of that turn.
NEXT = (USER, USER, ASSISTANT, USER)
NEXT_ROLE = ("user", "user", "assistant", "user")
KEPT = {(NOTHING, "s"): SYSTEM, (NOTHING, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
#: Cost of ending in each state: missing turns are inserted.
END = (0, 2 * INSERT, INSERT, 0)

BLANKS = " \t\n\x0b\x0c\r"
#: A turn as one byte: its role's initial, and whether it must go or ends early.
INITIALS = {"s": 0, "u": 1, "a": 2}
_MUST_GO, _CUT_OFF = 4, 8


# -- costs and edits of single turns ---------------------------------------------------
def _options(turn: int, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a turn: letter, cost, next state."""
    out = [("D", DELETE, state)]
    if not turn & _MUST_GO:
        extra = TRUNCATED if turn & _CUT_OFF else 0
        kept = KEPT.get((state, "sua?"[turn & 3]))
        if kept is not None:
            out.append(("K", extra, kept))
        out.append(("R", REROLE + extra, NEXT[state]))
    return out


@lru_cache(None)
def _costs(after: tuple, turn: int) -> tuple:
    """Cost of a turn and all that follows from each state, given the costs after it."""
    acted = [min(cost + after[to] for _, cost, to in _options(turn, state)) for state in range(4)]
    return tuple(min(acted[s], INSERT + acted[NEXT[s]], 2 * INSERT + acted[NEXT[NEXT[s]]]) for s in range(4))


@lru_cache(None)
def costs_before(after: tuple, turn: int) -> tuple:
    """``_costs`` less their minimum, so that vectors that differ by a constant are equal."""
    costs = _costs(after, turn)
    return tuple(c - min(costs) for c in costs)


@lru_cache(None)
def edits_of(after: tuple, turn: int, state: int) -> tuple[str, int]:
    """The first of the cheapest edits in alphabetical order, up to this turn's own, and the next state."""
    costs, letters = _costs(after, turn), ""
    while True:
        options = {letter: (cost + after[to], to) for letter, cost, to in _options(turn, state)}
        if options["D"][0] == costs[state]:
            return letters + "D", state
        if INSERT + costs[NEXT[state]] == costs[state]:
            letters, state = letters + "I", NEXT[state]
            continue
        letter = "K" if options.get("K", (None,))[0] == costs[state] else "R"
        return letters + letter, options[letter][1]


def cost_vectors(turns: bytes, after: tuple) -> list[tuple]:
    """The costs after each turn of a part, and before the first one in the last place."""
    vectors = [after]
    for turn in reversed(turns):
        vectors.append(costs_before(vectors[-1], turn))
    return vectors


def trace(turns: bytes, after: tuple, state: int) -> tuple[list[str], int]:
    """The edits of every turn of a part that starts in ``state``, and the state it ends in."""
    edits = []
    for turn, then in zip(turns, cost_vectors(turns, after)[-2::-1], strict=True):
        letters, state = edits_of(then, turn, state)
        edits.append(letters)
    return edits, state


# -- parts of conversations --------------------------------------------------------------
_PART = "conv_id {}, place long, whole boolean, turns array<long>, roles array<string>, texts array<string>"


def conversation_parts(rows: DataFrame) -> DataFrame:
    """Sort all turns and put those of a conversation together, in parts of bounded size.

    Turns without a number come first; equal numbers are ordered by role and a
    hash of the text. ``place`` orders the parts, ``whole`` marks conversations
    that are surely in one part. Null roles and texts read as empty.
    """
    filled = rows.select("conv_id", F.col("turn").cast("long"), *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    # Copies are told apart by their place in the input, so that any number of them spreads.
    order = ["conv_id", "turn", "role", "_text", "_copy"]
    dealt = filled.withColumns({"_text": F.xxhash64("text"), "_copy": F.monotonically_increasing_id()})
    ordered = dealt.repartitionByRange(*order).sortWithinPartitions(*order).select("conv_id", "turn", "role", "text")
    kind = rows.schema["conv_id"].dataType.simpleString()

    def cut(batches):
        place = TaskContext.get().partitionId() << 33
        held: tuple[list, list, list] = ([], [], [])
        conversation, size, open_ = None, 0, True  # open_: the conversation may have begun before this part
        for batch in batches:
            out = []
            for conv, turn, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ended = conv != conversation
                if held[0] and (ended or len(held[0]) >= PART_TURNS or size >= PART_CHARACTERS):
                    out.append((conversation, place, ended and not open_, *held))
                    held, size, open_, place = ([], [], []), 0, not ended, place + 1
                conversation = conv
                for column, value in zip(held, (turn, role, text), strict=True):
                    column.append(value)
                size += len(text)
            yield from _batches(out, batch.schema.field(0).type)
        if held[0]:
            yield from _batches([(conversation, place, False, *held)], batch.schema.field(0).type)

    return ordered.mapInArrow(cut, _PART.format(kind))


_KINDS = {
    "place": pa.int64(), "whole": pa.bool_(), "turns": pa.list_(pa.int64()), "roles": pa.list_(pa.string()), "texts": pa.list_(pa.string()),
}


def _batches(rows: list[tuple], conv_id: pa.DataType) -> Iterator[pa.RecordBatch]:
    if rows:
        columns = zip(zip(*rows, strict=True), [conv_id, *_KINDS.values()], strict=True)
        yield pa.RecordBatch.from_arrays([pa.array(x, type=t) for x, t in columns], names=["conv_id", *_KINDS])


def _same(role: str, text: str) -> int:
    """Hash by which equal turns of different parts are found."""
    return xxhash.xxh3_64_intdigest(f"{len(role)}:{role}{text}".encode()) - (1 << 63)


def judged_turns(roles: list[str], texts: list[str], seen: list[int] | None) -> tuple[bytes, list[int]]:
    """Each turn as one byte, and the numbers of blank, duplicate and truncated turns.

    ``seen`` holds the hashes of this part's turns that an earlier part also has.
    """
    codes, faults, known, before = bytearray(), [0, 0, 0], set(), set(seen or ())
    for role, text in zip(roles, texts, strict=True):
        code, end = INITIALS.get(role[:1], 3), text.rstrip(BLANKS)
        if not end:
            fault, code = 0, code | _MUST_GO
        elif (role, text) in known or before and _same(role, text) in before:
            fault, code = 1, code | _MUST_GO
        elif end[-1] not in ".!?":
            fault, code = 2, code | _CUT_OFF
        else:
            fault = None
        if fault is not None:
            faults[fault] += 1
        known.add((role, text))
        codes.append(code)
    return bytes(codes), faults


def _each_row(frame: DataFrame, function: Callable, schema: str) -> DataFrame:
    """Apply a function from a row's values (as a dict) to rows of ``schema``."""

    def run(batches):
        for batch in batches:
            rows = [out for i in range(batch.num_rows) for out in function(batch.slice(i, 1).to_pylist()[0])]
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return frame.mapInArrow(run, schema)


# -- conversations in several parts ---------------------------------------------------------
def turns_seen_before(parts: DataFrame, kind: str) -> DataFrame:
    """place and the hashes of its turns that an earlier part of the conversation has too."""

    def hashes(part):
        return [{"conv_id": part["conv_id"], "place": part["place"], "same": x} for x in {*map(_same, part["roles"], part["texts"])}]

    earlier = Window.partitionBy("conv_id", "same").orderBy("place")
    each = _each_row(parts, hashes, f"conv_id {kind}, place long, same long")
    return each.withColumn("nth", F.row_number().over(earlier)).where("nth > 1").groupBy("place").agg(F.collect_list("same").alias("seen"))


def settled(parts: DataFrame, first: str, order, result: Callable[[dict], str | None], name: str) -> DataFrame:
    """Add what each part starts from (column ``name``) and does not change any more.

    ``order`` sorts parts so that each gets its start from the one before it, the
    first one from ``first``; ``result`` says what a part hands on, or null where it
    hands on what it gets. All parts begin with a guess. A pass repeats those whose
    neighbour handed on something else, which ends as soon as no guess was wrong.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in parts.schema.fields)
    ahead = Window.partitionBy("conv_id").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)

    def run(part):
        again = part["given"] != part[name]
        return [part | {"given": part[name], "result": result(part) if again else part["result"]}]

    now = parts.withColumns({name: F.lit(first), "given": F.lit(""), "result": F.lit(None).cast("string")})
    while True:
        now = stored(_each_row(now, run, f"{columns}, `{name}` string, given string, result string"), "conversation-pass")
        now = now.withColumn(name, F.coalesce(F.last("result", ignorenulls=True).over(ahead), F.lit(first)))
        if now.where(F.col(name) != F.col("given")).isEmpty():
            return now.drop("given", "result")


def _vector(text: str) -> tuple:
    return tuple(map(int, text.split(",")))


def joined_up(parts: DataFrame, kind: str) -> DataFrame:
    """Per part of a cut conversation: turns seen before, costs after it, the state it starts in, and whether it is the last."""
    seen = stored(turns_seen_before(parts, kind), "conversation-repeats")
    with_seen = parts.join(seen, "place", "left")

    def codes(part):
        turns = judged_turns(part["roles"], part["texts"], part["seen"])[0]
        return [{"conv_id": part["conv_id"], "place": part["place"], "codes": turns}]

    def costs(part):
        if all(turn & _MUST_GO for turn in part["codes"]):
            return None  # deleting turns adds the same to every state
        return ",".join(map(str, cost_vectors(part["codes"], _vector(part["after"]))[-1]))

    def end_state(part):
        if all(turn & _MUST_GO for turn in part["codes"]):
            return None
        return str(trace(part["codes"], _vector(part["after"]), int(part["state"]))[1])

    coded = _each_row(with_seen.select("conv_id", "place", "roles", "texts", "seen"), codes, f"conv_id {kind}, place long, codes binary")
    backward = settled(coded, ",".join(map(str, END)), F.desc("place"), costs, "after")
    forward = settled(backward, str(NOTHING), F.asc("place"), end_state, "state")
    last = F.lead("place").over(Window.partitionBy("conv_id").orderBy("place")).isNull()
    found = forward.select("place", "after", "state", last.alias("last"))
    return with_seen.join(found, "place")


# -- repaired conversations --------------------------------------------------------------------
_REPAIRED = (
    "conv_id {}, place long, first_turn long, last_turn long, n_turns long, first_role string, last_role string, illegal long, "
    "blank long, duplicate long, truncated long, cost long, audit string, turns array<long>, roles array<string>, texts array<string>"
)


def repaired_part(part: dict) -> dict:
    """Apply the cheapest edits to one part and count its faults.

    A whole conversation needs no more than its turns. A part of one also needs
    what ``joined_up`` adds.
    """
    turns, roles, texts = part["turns"], part["roles"], part["texts"]
    codes, (blank, duplicate, truncated) = judged_turns(roles, texts, part.get("seen"))
    state = int(part.get("state") or NOTHING)
    edits, end = trace(codes, _vector(part["after"]) if part.get("after") else END, state)
    if part.get("last", True):
        edits.append("I" * (END[end] // INSERT))
    cost, kept = 0, []
    for i, letters in enumerate(edits):
        for letter in letters:
            if letter == "D":
                cost += DELETE
                continue
            role, to = NEXT_ROLE[state], NEXT[state]
            if letter == "I":
                cost += INSERT
                kept.append((None, role, ""))
            else:
                if letter == "K":
                    role, to = roles[i], KEPT[state, roles[i][:1]]
                cost += (REROLE if letter == "R" else 0) + (TRUNCATED if codes[i] & _CUT_OFF else 0)
                kept.append((turns[i], role, texts[i]))
            state = to
    numbers = [t for t in turns if t is not None]
    initials = [role[:1] for role in roles]
    return {
        "conv_id": part["conv_id"], "place": part["place"],
        "first_turn": min(numbers, default=None), "last_turn": max(numbers, default=None), "n_turns": len(set(numbers)),
        "first_role": initials[0], "last_role": initials[-1], "illegal": sum(map(_illegal, initials, initials[1:])),
        "blank": blank, "duplicate": duplicate, "truncated": truncated, "cost": cost, "audit": "".join(edits),
        "turns": [k[0] for k in kept], "roles": [k[1] for k in kept], "texts": [k[2] for k in kept],
    }


def _illegal(a: str, b: str) -> bool:
    return a + b not in ("su", "ua", "au")


def _repaired(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repaired conversations that lie in one part, and the parts of all others."""
    kind = rows.schema["conv_id"].dataType.simpleString()
    parts = stored(conversation_parts(rows), "conversation-parts")
    schema = _REPAIRED.format(kind)
    cut = joined_up(parts.where("not whole"), kind)
    return tuple(_each_row(some, lambda part: [repaired_part(part)], schema) for some in (parts.where("whole"), cut))


def repaired_turns(rows: DataFrame) -> DataFrame:
    """All turns after repair: conv_id, position (from 0 within ``place``), turn, role and text.

    ``rows`` has conv_id, turn, role and text; other columns are ignored. Inserted
    turns have no number and an empty text. Blank turns and repeats are gone.
    """
    whole, cut = _repaired(rows)
    each = F.posexplode(F.arrays_zip("turns", "roles", "texts")).alias("position", "kept")
    turns = whole.unionByName(cut).select("conv_id", "place", each)
    return turns.select("conv_id", "place", "position", F.col("kept.turns").alias("turn"), F.col("kept.roles").alias("role"), F.col("kept.texts").alias("text"))


_REPORT = (
    "conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
)


def _reports(parts: DataFrame, kind: str) -> DataFrame:
    """One row per conversation, from its parts one after another."""

    def run(batches):
        report, digest, last, low, turns = None, None, None, None, 0

        def closed():
            gaps = last["last_turn"] - low + 1 - turns if low is not None else 0
            return report | {"gaps": gaps, "audit": "".join(report["audit"]), "repaired_sha256": digest.hexdigest()}

        for batch in batches:
            done = []
            for i in range(batch.num_rows):
                part = batch.slice(i, 1).to_pylist()[0]
                if report is None or report["conv_id"] != part["conv_id"]:
                    if report is not None:
                        done.append(closed())
                    report = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0) | {"conv_id": part["conv_id"], "audit": []}
                    digest, last, low, turns, empty = sha256(), None, None, 0, True
                for name in ("blank", "duplicate", "truncated", "illegal", "cost"):
                    report[name] += part[name]
                report["audit"].append(part["audit"])
                if last is not None:
                    report["illegal"] += _illegal(last["last_role"], part["first_role"])
                    if last["last_turn"] is not None and last["last_turn"] == part["first_turn"]:
                        turns -= 1
                turns += part["n_turns"]
                low = part["first_turn"] if low is None else low
                last = {"last_turn": part["last_turn"], "last_role": part["last_role"]}
                lines = "\n".join(map("{}:{}".format, part["roles"], part["texts"]))
                if part["roles"]:
                    digest.update(("" if empty else "\n").encode() + lines.encode())
                    empty = False
            if done:
                yield pa.RecordBatch.from_pylist(done, schema=arrow)
        if report is not None:
            yield pa.RecordBatch.from_pylist([closed()], schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = _REPORT.format(kind)
    arrow = to_arrow_schema(StructType.fromDDL(schema))
    return parts.mapInArrow(run, schema)


def repair_reports(rows: DataFrame) -> DataFrame:
    """Per conversation: faults found, cost and letters of the edits, and the SHA-256 of the repaired turns.

    ``gaps`` are missing turn numbers, ``illegal`` neighbours whose roles cannot
    follow each other, both before repair. A blank turn is not also a duplicate,
    and a duplicate not also truncated. A digest needs its text in order, so the
    parts of a long conversation pass through one task, one at a time.
    """
    kind = rows.schema["conv_id"].dataType.simpleString()
    whole, cut = _repaired(rows)
    in_order = cut.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return _reports(whole, kind).unionByName(_reports(in_order, kind))
