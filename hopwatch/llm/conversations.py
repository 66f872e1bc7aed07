"""Repairing the structure of conversations at the least cost.

A sound conversation has an optional system turn and then user and assistant turns
in alternation, assistant last.  Turns are aligned with such a target by edit
distance: for every feasible length of the target a Wagner-Fischer matrix is
filled, only within the band that the best cost found so far allows, and traced
back to an audit with one letter per edit.

Long conversations are aligned in blocks, from every role that may precede a
block to every role that may end it.  Joining the blocks' costs gives the same
result as one matrix, in time and memory that grow with the number of turns only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hopwatch.config import staged

WHITE_SPACE = " \t\n\v\f\r"
REROLE, INSERT, DELETE, CUT_OFF = 3, 3, 4, 3
#: Turns aligned in one matrix.
BLOCK = 64
#: What came before: nothing, a system turn, a user turn, an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: Edits that end a conversation properly after each of these.
ENDINGS = {NOTHING: "", SYSTEM: "II", USER: "I", ASSISTANT: ""}
TOO_MUCH = 1 << 60


def _gap(turns: int, targets: int) -> int:
    """The least cost of the edits that make up for a difference in length."""
    return (turns - targets) * DELETE if turns > targets else (targets - turns) * INSERT


def _edit_costs(code: str, target: str) -> int:
    """Cost of turning a turn into one of the target's role, by keeping or reroling it."""
    if code == "x" or target == "s" and code.lower() != "s":
        return TOO_MUCH
    return (0 if code.lower() == target else REROLE) + (CUT_OFF if code.isupper() else 0)


def _matrix(codes: str, target: str, most: int) -> list[dict[int, int]]:
    """Least cost from each cell to the end, for cells on paths of at most ``most``."""
    n, length = len(codes), len(target)
    rows: list[dict[int, int]] = [{} for _ in range(n + 1)]
    rows[n][length] = 0
    for i in range(n - 1, -1, -1):
        row, below = rows[i], rows[i + 1]
        low = max(0, i - most // DELETE)
        for j in range(min(length, i + most // INSERT), low - 1, -1):
            if _gap(i, j) + _gap(n - i, length - j) > most:
                continue
            cost = below.get(j, TOO_MUCH) + DELETE
            if j < length:
                cost = min(cost, below.get(j + 1, TOO_MUCH) + _edit_costs(codes[i], target[j]))
                if target[j] != "s":
                    cost = min(cost, row.get(j + 1, TOO_MUCH) + INSERT)
            if cost <= most:
                row[j] = cost
    return rows


def _audit(codes: str, target: str, rows: list[dict[int, int]]) -> str:
    """The first in ASCII order of the cheapest edit sequences: D, I, K, R."""
    i = j = 0
    out = []
    while i < len(codes):
        cost = rows[i][j]
        if cost == rows[i + 1].get(j, TOO_MUCH) + DELETE:
            letter, i = "D", i + 1
        elif j < len(target) and target[j] != "s" and cost == rows[i].get(j + 1, TOO_MUCH) + INSERT:
            letter, j = "I", j + 1
        else:
            letter = "K" if codes[i].lower() == target[j] else "R"
            i, j = i + 1, j + 1
        out.append(letter)
    return "".join(out)


def _targets(before: int, after: int, turns: int) -> Iterator[str]:
    """Target roles that lead from ``before`` to ``after``, the likeliest lengths first."""
    starts = ["", "s"] if before == NOTHING else [""]
    found = []
    for start in starts:
        roles = start + ("au" if before == USER else "ua") * (2 * turns + 2)
        for length in range(len(start), 3 * turns + 3):
            if (AFTER[roles[length - 1]] if length else before) == after:
                found.append(roles[:length])
    return iter(sorted(found, key=lambda t: _gap(turns, len(t))))


def align(codes: str, before: int, after: int) -> tuple[int, str] | None:
    """The cheapest edits of a block of turns, as cost and audit; None if there are none.

    ``codes`` has a letter per turn: its role's initial, upper case if the text is
    cut off, or ``x`` if it must go.  The last edit is one of the last turn.
    """
    best = None
    for target in _targets(before, after, len(codes)):
        gap = _gap(len(codes), len(target))
        if best and gap > best[0]:
            break
        # Without a cost to beat, the band widens until it holds a path.
        most = best[0] if best else gap + DELETE
        limit = best[0] if best else len(codes) * (DELETE + INSERT + REROLE) + gap
        while True:
            rows = _matrix(codes, target, most)
            if 0 in rows[0] or most >= limit:
                break
            most *= 2
        if 0 in rows[0]:
            found = (rows[0][0], _audit(codes, target, rows))
            best = min(best, found) if best else found
    return best


@lru_cache(maxsize=100_000)
def block_edits(codes: str, first: bool) -> list[tuple[int, int, int, str]]:
    """All ways through a block: role before, role after, cost, audit."""
    ways = ((b, a, align(codes, b, a)) for b in ([NOTHING] if first else range(4)) for a in range(4))
    return [(b, a, *found) for b, a, found in ways if found]


def join_blocks(blocks: Iterable[list[tuple[int, int, int, str]]]) -> tuple[int, str]:
    """Cost and audit of a whole conversation from its blocks, in order."""
    costs, order, trail = {NOTHING: 0}, {NOTHING: 0}, []
    for ways in blocks:
        new: dict[int, tuple] = {}
        for before, after, cost, audit in ways:
            if before in costs:
                # Equal costs go by the audit so far, of which the order is known, then by the block's.
                found = (costs[before] + cost, order[before], audit, before)
                new[after] = min(new.get(after, found), found)
        trail.append(new)
        costs = {k: v[0] for k, v in new.items()}
        order = {k: place for place, k in enumerate(sorted(new, key=lambda k: new[k][1:3]))}
    cost, _, last = min((costs[k] + INSERT * len(ENDINGS[k]), order[k], k) for k in costs)
    parts, at = [ENDINGS[last]], last
    for new in reversed(trail):
        parts.append(new[at][2])
        at = new[at][3]
    return cost, "".join(reversed(parts))


LEGAL = {"su", "ua", "au"}
COUNTS = ("blank", "duplicate", "truncated", "illegal")
BLOCK_TYPE = ("conv_id {0}, turn long, digest string, first_turn long, last_turn long, turns long, first_role string, last_role string, "
              "blank long, duplicate long, truncated long, illegal long, edits array<struct<before:int,after:int,cost:long,audit:string>>")


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for at in range(0, len(batch), 4096):
            yield from batch.slice(at, 4096).to_pylist()


def _sent(rows: Iterable[dict], schema: pa.Schema, at_once: int = 4096) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == at_once:
            yield pa.RecordBatch.from_pylist(held, schema)
            held = []
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def _schema(ddl: str) -> tuple[str, pa.Schema]:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType
    return ddl, to_arrow_schema(StructType.fromDDL(ddl))


def _turns(row: dict) -> Iterator[tuple[str, str]]:
    """Code and fault of a row and of its copies."""
    blank, again = row["blank"], row["again"]
    role = row["role"] if row["role"] in ("s", "u", "a") else "o"
    first = "blank" if blank else "duplicate" if again else "truncated" if row["cut"] else ""
    yield "x" if blank or again else role.upper() if row["cut"] else role, first
    for _ in range(row["copies"] - 1):
        yield "x", "blank" if blank else "duplicate"


def _blocks(schema: pa.Schema):
    """Blocks of the turns of each conversation, which come in order."""
    def block(rows: list[tuple[dict, str, str]], first: bool) -> dict:
        head, tail = rows[0][0], rows[-1][0]
        roles = [r["role"] for r, _, _ in rows]
        known = [r["turn"] for r, _, _ in rows if r["turn"] is not None]
        faults = [f for _, _, f in rows]
        edits = block_edits("".join(c for _, c, _ in rows), first)
        return {"conv_id": head["conv_id"], "turn": head["turn"], "digest": head["digest"], "first_turn": known[0] if known else None,
                "last_turn": tail["turn"], "turns": len(set(known)), "first_role": roles[0], "last_role": roles[-1],
                **{k: faults.count(k) for k in COUNTS[:3]},
                "illegal": sum(a + b not in LEGAL for a, b in zip(roles, roles[1:], strict=False)),
                "edits": [dict(zip(("before", "after", "cost", "audit"), e, strict=True)) for e in edits]}

    def made(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        # The first conversation of a task may have begun in another one.
        for place, (_, rows) in enumerate(groupby(_rows(batches), key=lambda r: r["conv_id"])):
            held, first = [], place > 0
            for row in rows:
                for code, fault in _turns(row):
                    if len(held) == BLOCK:
                        yield block(held, first)
                        held, first = [], False
                    held.append((row, code, fault))
            yield block(held, first)
    return lambda batches: _sent(made(batches), schema)


def _reports(schema: pa.Schema):
    def report(conv_id, blocks: Iterator[dict]) -> dict:
        out = {"conv_id": conv_id, "gaps": 0, **dict.fromkeys(COUNTS, 0)}
        least = last = role = None

        def edits() -> Iterator[list[tuple]]:
            nonlocal least, last, role
            for b in blocks:
                for k in COUNTS:
                    out[k] += b[k]
                out["illegal"] += role is not None and role + b["first_role"] not in LEGAL
                role = b["last_role"]
                out["gaps"] -= b["turns"] - (last is not None and last == b["first_turn"])
                last = b["last_turn"]
                if least is None:
                    least = b["first_turn"]
                yield [tuple(e.values()) for e in b["edits"]]
        out["cost"], out["audit"] = join_blocks(edits())
        if last is not None:
            out["gaps"] += last - least + 1
        return out

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(_rows(batches), key=lambda r: r["conv_id"])
        return _sent((report(k, rows) for k, rows in groups), schema)
    return run


def _judged(turns: DataFrame) -> DataFrame:
    """Turns with a digest of role and text; null role or text counts as empty."""
    rows = turns.filter(F.col("conv_id").isNotNull()).select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("digest", F.md5(F.concat_ws(":", F.length("role"), "role", "text")))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults of every conversation and the cheapest edits that repair its structure.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns count in the order of ``turn``, nulls first, equal numbers in
    the order of a digest of role and text.  Returns one row per conversation:

    * ``gaps``: turn numbers missing between the least and the greatest.
    * ``blank``, ``duplicate``, ``truncated``: turns whose first fault is to have
      no text, a role and text seen before, or no full stop, ``!`` or ``?`` at the end.
    * ``illegal``: neighbours that are not system-user, user-assistant or assistant-user.
    * ``cost`` and ``audit`` of the repair.  The audit has a letter per edit: K
      keeps a turn (0), R gives it the role user or assistant (3), D deletes it
      (4, a must for blank and duplicate turns), I inserts an empty one (3).  A
      truncated turn that stays costs 3 more.  Of equally cheap repairs the first
      audit in ASCII order counts.

    A null role or text counts as empty.  Turns without a ``conv_id`` belong to no
    conversation and are left out; an empty table gives no rows.  Rows are spread
    over tasks by turn, so a conversation of any length uses many.
    """
    rows = _judged(turns)
    bare = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    facts = rows.select("conv_id", "turn", "digest", F.substring("role", 1, 1).alias("role"), (bare == "").alias("blank"),
                        (~F.substring(bare, -1, 1).isin(".", "!", "?")).alias("cut"))
    facts = staged(facts.groupBy("conv_id", "turn", "digest", "role", "blank", "cut")
                   .agg(F.count("*").alias("copies")), "turn-facts")
    order = F.struct(F.col("turn").isNotNull(), "turn")
    first = facts.groupBy("conv_id", "digest").agg(F.min(order).alias("first"))
    marked = staged(facts.join(first, ["conv_id", "digest"]).withColumn("again", order != F.col("first")).drop("first"),
                    "marked-turns")
    keys = ["conv_id", F.col("turn").asc_nulls_first(), "digest"]
    kind = turns.schema["conv_id"].dataType.simpleString()
    block_ddl, block_schema = _schema(BLOCK_TYPE.format(kind))
    blocks = marked.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(_blocks(block_schema), block_ddl)
    ddl, schema = _schema(f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, "
                                              "illegal long, cost long, audit string")
    return staged(blocks.repartition("conv_id").sortWithinPartitions(*keys).mapInArrow(_reports(schema), ddl), "audits")


def _repaired(schema: pa.Schema):
    """Apply each conversation's audit, which comes before its turns."""
    def edited(rows: Iterator[dict]) -> Iterator[dict]:
        audit, at, before, place = next(rows)["audit"], 0, NOTHING, 0

        def turn(row: dict | None, letter: str) -> dict:
            nonlocal before, place
            role = row["role"] if letter == "K" else "assistant" if before == USER else "user"
            before = AFTER[role[0]]
            place += 1
            return {"conv_id": conv_id, "place": place - 1, "role": role, "text": row["text"] if row else ""}
        for row in rows:
            conv_id = row["conv_id"]
            while audit[at] == "I":
                yield turn(None, "I")
                at += 1
            if audit[at] != "D":
                yield turn(row, audit[at])
            at += 1
        for _ in range(at, len(audit)):
            yield turn(None, "I")

    def made(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for _, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            yield from edited(rows)
    return lambda batches: _sent(made(batches), schema)


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: ``conv_id``, ``place`` from 0, ``role`` and ``text``.

    ``audits`` comes from :func:`audit_conversations` for the same turns.  A
    conversation's turns come one after the other, in order and in one task,
    which reads them as a stream and keeps only the audit.
    """
    rows = _judged(turns).select("conv_id", F.lit(1).alias("part"), "turn", "digest", "role", "text",
                                 F.lit(None).cast("string").alias("audit"))
    first = audits.select("conv_id", F.lit(0).alias("part"), "audit")
    kind = turns.schema["conv_id"].dataType.simpleString()
    ddl, schema = _schema(f"conv_id {kind}, place long, role string, text string")
    return (rows.unionByName(first, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", "part", F.col("turn").asc_nulls_first(), "digest")
            .mapInArrow(_repaired(schema), ddl))


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """``conv_id`` and SHA-256 of the turns as ``role:text``, joined by line breaks.

    Takes the rows of :func:`repair_conversations` as they come.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()
    ddl, schema = _schema(f"conv_id {kind}, sha256 string")

    def digests(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
        for conv_id, rows in groupby(_rows(batches), key=lambda r: r["conv_id"]):
            digest = hashlib.sha256()
            for row in rows:
                start = "\n" if row["place"] else ""
                digest.update(f"{start}{row['role']}:{row['text']}".encode())
            yield {"conv_id": conv_id, "sha256": digest.hexdigest()}
    return repaired.mapInArrow(lambda batches: _sent(digests(batches), schema), ddl)
