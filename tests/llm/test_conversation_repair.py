"""The cheapest repair of conversations, against a search over all turns in order. All turns are made up."""

import hashlib
import random
import re

from eventstrata.llm import conversation_repair as repair

AFTER = {"": "u", "s": "u", "u": "a", "a": "u"}
NAMES = {"u": "user", "a": "assistant"}


def with_insertions(best):
    for _ in range(3):
        for last, (cost, audit, turns) in list(best.items()):
            new = AFTER[last]
            found = (cost + 5, audit + "I", turns + ((NAMES[new], ""),))
            best[new] = min(best.get(new, found), found, key=lambda x: x[:2])
    return best


def expected(rows):
    """The report of one conversation, by keeping the cheapest repair for each last speaker."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda y: (y[0] is not None, y[0] or 0, y[1].encode(), y[2].encode()))
    seen, faults, best = set(), [], with_insertions({"": (0, "", ())})
    for _, role, text in rows:
        visible = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
        new = {}
        for last, (cost, audit, turns) in best.items():
            ways = [(last, 2, "D", ())]
            if faults[-1] not in ("blank", "duplicate"):
                extra = 5 * (faults[-1] == "truncated")
                if role[:1] and role[:1] in AFTER[last] + "s" * (last == ""):
                    ways.append((role[0], extra, "K", ((role, text),)))
                ways.append((AFTER[last], extra + 1, "R", ((NAMES[AFTER[last]], text),)))
            for speaker, price, letter, kept in ways:
                found = (cost + price, audit + letter, turns + kept)
                new[speaker] = min(new.get(speaker, found), found, key=lambda x: x[:2])
        best = with_insertions(new)
    cost, audit, turns = min(best[k] for k in ("", "a") if k in best)
    numbers = {t for t, _, _ in rows if t is not None}
    return (
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
        sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest(),
    )


def made_up_turns():
    rng = random.Random(5)
    roles, texts = ["user", "assistant", "user", "assistant", "system", "tool", "", None], ["Yes.", "No!", "and then", "", " \n", None, "Why? "]
    rows = [(i // 12 if i % 50 else None, rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts) if i % 3 else f"Line {i}.") for i in range(1500)]
    return rows + [(1000, i, ("user", "assistant")[i % 2 if i % 7 else 0], f"Turn {i}." if i % 5 else "cut off") for i in range(300)]


def test_report_equals_a_search_over_all_turns(spark, monkeypatch):
    monkeypatch.setattr(repair, "PIECE", 50)  # the long conversation is parsed in several pieces
    rows = made_up_turns()
    frame = spark.createDataFrame([(c, t, r, x, "other") for c, t, r, x in rows], "conv_id long, turn long, role string, text string, ROLE string")
    lost = spark.createDataFrame([(5000,), (5000,), (3,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair.repair_report(frame, lost).collect()}
    want = {c: expected([x[1:] for x in rows if x[0] == c]) for c in {r[0] for r in rows}}
    assert got == want | {5000: expected([])}


def test_repaired_conversations_are_sound(spark):
    frame = spark.createDataFrame(made_up_turns(), "conv_id long, turn long, role string, text string")
    speakers = {}
    for r in sorted(repair.repair_conversations(frame).collect(), key=lambda r: r.place):
        speakers[r.conv_id] = speakers.get(r.conv_id, "") + r.role[0]
    assert speakers and all(re.fullmatch("s?(ua)+", s) for s in speakers.values())


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id string, turn int, role string, text string")
    assert repair.repair_report(empty).count() == 0 and repair.repair_conversations(empty).count() == 0
