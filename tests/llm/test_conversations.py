"""Repairs compared with a search through all edits.  All turns are made up for the tests."""

import hashlib
import heapq
import random

from hopwatch.llm.conversations import BLOCK, align, audit_conversations, conversation_digests, repair_conversations

KIND = "conv_id long, turn long, role string, text string, audit string"


def cheapest(codes):
    """Cost and audit by trying edits in order of cost and letters."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, i, last = heapq.heappop(heap)
        if (i, last) in seen:
            continue
        if i == len(codes) and last in ("", "a"):
            return cost, audit
        seen.add((i, last))
        want = "a" if last == "u" else "u"
        heapq.heappush(heap, (cost + 3, audit + "I", i, want))
        if i < len(codes):
            code, cut = codes[i].lower(), 3 * codes[i].isupper()
            heapq.heappush(heap, (cost + 4, audit + "D", i + 1, last))
            if code == want or code == "s" and not last:
                heapq.heappush(heap, (cost + cut, audit + "K", i + 1, code))
            if code not in ("x", want):
                heapq.heappush(heap, (cost + 3 + cut, audit + "R", i + 1, want))


def codes_of(rows):
    """Codes and fault counts of turns in order."""
    seen, out, counts = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        bare = text.rstrip(" \t\n\v\f\r")
        fault = "blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else ""
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        code = role[:1] if role[:1] in ("s", "u", "a") and role else "o"
        out += "x" if fault in ("blank", "duplicate") else code.upper() if fault else code
    return out, counts


def made_up(rng, length):
    """Turns with distinct numbers and every kind of fault."""
    rows, numbers = [], sorted(rng.sample(range(3 * length + 2), length))
    for k, turn in enumerate(numbers):
        role = ["user", "assistant"][k % 2] if rng.random() < .8 else rng.choice(["system", "user", "tool", ""])
        rows.append((turn, role, rng.choice(["Yes.", f"Turn {k}.", f"Turn {k}!", f"cut {k}", " \n"])))
    return rows


def test_all_kinds_of_conversations(spark):
    rng = random.Random(7)
    talks = {k: made_up(rng, rng.choice([1, 2, 3, 5, 8, 12])) for k in range(150)}
    talks |= {200: made_up(rng, 5 * BLOCK + 3), 201: made_up(rng, 2 * BLOCK)}
    rows = [(k, *turn, "kept out") for k, turns in talks.items() for turn in turns]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, KIND).repartition(6)
    audits = audit_conversations(frame)
    repaired = repair_conversations(frame, audits)
    digests = {r.conv_id: r.sha256 for r in conversation_digests(repaired).collect()}
    turns = {}
    for r in repaired.collect():
        turns.setdefault(r.conv_id, []).append((r.place, r.role, r.text))
    got = {r.conv_id: r for r in audits.collect()}
    assert got.keys() == talks.keys()
    for k, talk in talks.items():
        codes, counts = codes_of(talk)
        r = got[k]
        assert (r.cost, r.audit) == cheapest(codes), codes
        assert {name: r[name] for name in counts} == counts
        pairs = zip(talk, talk[1:], strict=False)
        assert r.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs)
        assert r.gaps == talk[-1][0] - talk[0][0] + 1 - len(talk)
        sound = sorted(turns.get(k, []))
        roles = "".join(role[0] for _, role, _ in sound)
        assert roles.removeprefix("s").replace("ua", "") == "" and roles != "s"
        kept = iter(talk)
        want = []
        for letter in r.audit:
            turn = next(kept) if letter != "I" else None
            if letter != "D":
                want.append((letter, turn[1] if letter == "K" else None, turn[2] if turn else ""))
        assert [text for *_, text in sound] == [text for *_, text in want]
        assert all(role in (None, s[1]) for s, (_, role, _) in zip(sound, want, strict=True))
        if sound:
            joined = "\n".join(f"{role}:{text}" for _, role, text in sound)
            assert digests[k] == hashlib.sha256(joined.encode()).hexdigest()
        else:
            assert k not in digests


def test_alignment_of_short_blocks():
    assert align("ua", 0, 3) == (0, "KK")
    assert align("aa", 0, 3) == (3, "RK")
    assert align("x", 0, 1) is None


def test_nulls_copies_and_no_rows(spark):
    rows = [(1, None, "user", "Hi.", None), (1, None, "user", "Hi.", None), (1, 4, None, None, None),
            (1, 4, "assistant", "Yes.", None), (None, 1, "user", "Hi.", None), (2, None, None, "x.", None)]
    got = {r.conv_id: r for r in audit_conversations(spark.createDataFrame(rows, KIND)).collect()}
    assert got.keys() == {1, 2}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].cost) == (0, 1, 1, 8)
    assert sorted(got[1].audit) == ["D", "D", "K", "K"] and (got[2].gaps, got[2].cost, got[2].audit) == (0, 4, "D")
    none = spark.createDataFrame([], KIND)
    assert audit_conversations(none).count() == 0
