"""Conversation repair against a search over all edits, on made-up turns with faults."""

import hashlib
import heapq
import random
import re
from itertools import groupby

from tickwright.llm.turn_repair import cheapest_edits, repair_summary, repaired_turns

SOUND = re.compile("(s?(ua)+)?")
BLANK = " \t\n\v\f\r"


def search_edits(symbols):
    """Cheapest cost and its alphabetically first edits, by trying all edits that can still become sound."""
    best = None
    waiting = [(0, "", 0, "")]
    seen = {}
    while waiting:
        cost, edits, at, roles = heapq.heappop(waiting)
        if best and cost > best[0]:
            break
        if not re.fullmatch("s?(ua)*u?", roles) or seen.get((at, roles[-1:]), (cost, edits)) < (cost, edits):
            continue
        seen[(at, roles[-1:])] = (cost, edits)
        if at == len(symbols) and SOUND.fullmatch(roles):
            best = min(best or (cost, edits), (cost, edits))
        for role in "ua":
            heapq.heappush(waiting, (cost + 2, edits + "I", at, roles + role))
        if at < len(symbols):
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, roles))
            role, fault = symbols[at][:-1], symbols[at][-1]
            if fault not in "bd":
                heapq.heappush(waiting, (cost + (fault == "t"), edits + "K", at + 1, roles + (role or "?")))
                for new in "ua":
                    heapq.heappush(waiting, (cost + 2 + (fault == "t"), edits + "R", at + 1, roles + new))
    return best


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(2)
    for _ in range(1500):
        symbols = [rng.choice(["u", "a", "s", "u", "a", "x", ""]) + rng.choice("nnntbd") for _ in range(rng.randint(0, 7))]
        if rng.random() < 0.5:
            symbols = [s for s in symbols for _ in range(rng.choice([1, 1, 4]))][:9]
        runs = [(symbol, len(list(same))) for symbol, same in groupby(symbols)]
        assert cheapest_edits(runs) == search_edits(symbols), symbols


def test_long_runs_cost_what_their_turns_cost():
    for count in (1, 2, 1000, 4097):
        cost, edits = cheapest_edits([("un", count)])
        assert cost == 2 * ((count + 1) // 2) and len(edits.replace("I", "")) == count


def expected_summary(turns):
    """Faults, audit and repaired text of one conversation, straight from the rules."""
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1].encode(), t[2].encode()))
    seen, symbols, counts = set(), [], dict.fromkeys("bdtn", 0)
    for _, role, text in turns:
        bare = text.strip(BLANK)
        fault = "b" if not bare else "d" if (role, text) in seen else "t" if bare[-1] not in ".!?" else "n"
        seen.add((role, text))
        counts[fault] += 1
        symbols.append(role[:1] + fault)
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum(a[:-1] + b[:-1] not in ("su", "ua", "au") for a, b in zip(symbols, symbols[1:], strict=False))
    cost, edits = search_edits(symbols)
    lines, rest = [], iter(turns)
    for edit in edits:
        _, role, text = next(rest) if edit != "I" else (None, "", "")
        if edit == "D":
            continue
        due = "assistant" if lines and lines[-1].startswith("u") else "user"
        lines.append(f"{role if edit == 'K' else due}:{text}")
    text = "\n".join(lines)
    return gaps, counts["b"], counts["d"], counts["t"], illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest()


def test_conversations_with_odd_rows(spark):
    rng = random.Random(4)
    rows = []
    for conv in range(80):
        for turn in range(rng.randint(1, 9)):
            number = rng.choice([turn, turn, turn, turn + 2, None])
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
            text = rng.choice(["Yes.", "No!", "Why?  \n", "cut off", "é", "", " \t", None, "A:\nb."])
            rows += [(conv, number, role, text, 1)] * rng.choice([1, 1, 1, 2])
    rows.append((None, 0, "user", "Hello.", 1))
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit int")
    got = {row.conv_id: tuple(row)[1:] for row in repair_summary(turns).collect()}
    assert len(got) == 81
    for conv, summary in got.items():
        mine = [(turn, role if role is not None else " ", text if text is not None else " ")
                for c, turn, role, text, _ in rows if c == conv]
        assert summary == expected_summary(mine), mine
    texts = {}
    for row in sorted(repaired_turns(turns).collect(), key=lambda r: (r.conv_id or -1, r.place)):
        texts.setdefault(row.conv_id, []).append(f"{row.role}:{row.text}")
    for conv, summary in got.items():
        assert hashlib.sha256("\n".join(texts.get(conv, [])).encode()).hexdigest() == summary[-1]
    assert repair_summary(turns.limit(0)).count() == 0
