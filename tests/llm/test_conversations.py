import hashlib
import heapq
import random
import re

from tillsight.llm import conversations

GRAMMAR = re.compile(r"(s?(ua)+)?")


def plain_repair(turns):
    """Cheapest cost and first edits by ASCII, by trying paths from the cheapest on."""
    todo, done = [(0, "", 0, "")], set()
    while todo:
        cost, edits, at, roles = heapq.heappop(todo)
        if at == len(turns) and GRAMMAR.fullmatch(roles):
            return cost, edits
        if (key := (at, roles[-1:])) in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(key)
        for new in "ua":
            heapq.heappush(todo, (cost + 3, edits + "I", at, roles + new))
        if at < len(turns):
            initial, fault = turns[at]
            heapq.heappush(todo, (cost + 4, edits + "D", at + 1, roles))
            if fault in ("", "t"):
                extra = 3 * (fault == "t")
                heapq.heappush(todo, (cost + extra, edits + "K", at + 1, roles + initial))
                for new in "ua":
                    heapq.heappush(todo, (cost + extra + 3, edits + "R", at + 1, roles + new))


def made_turns(rng, count):
    return [(rng.choice("uauauasx"), rng.choice(["", "", "", "b", "d", "t"])) for _ in range(count)]


def test_search_finds_the_first_of_the_cheapest_repairs(monkeypatch):
    rng = random.Random(5)
    for stretch in (64, 3, 1):
        monkeypatch.setattr(conversations, "STRETCH", stretch)
        for size in [*range(12)] * 25:
            turns = made_turns(rng, size)
            assert conversations.repair(iter(turns)) == plain_repair(turns), turns


def test_long_conversations_are_searched_in_stretches(monkeypatch):
    turns = made_turns(random.Random(6), 400)
    short = conversations.repair(iter(turns))
    monkeypatch.setattr(conversations, "STRETCH", 150)
    assert conversations.repair(iter(turns)) == short == plain_repair(turns)


def test_report(spark):
    # Conversations made up for the test.
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind."), (2, 2, "assistant", "Yes?"), (2, 2, "assistant", "Yes?"), (2, 5, "user", "no end \n"),
        (3, None, None, None), (3, None, "user", "\t"),
        (4, 3, "tool", "a. "), (None, 1, "user", "x."),
    ]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "conv_id long, turn long, role string, text string, place int, cost string")
    found = {r.conv_id: r for r in conversations.repair_report(docs).collect()}
    code = lambda *turns: hashlib.sha256("\n".join(turns).encode()).hexdigest()
    want = {
        1: (0, 0, 0, 0, 0, 0, "KK", code("user:Hi.", "assistant:Hello!")),
        2: (3, 0, 1, 1, 2, 11, "KIKDD", code("system:Be kind.", "user:", "assistant:Yes?")),
        3: (0, 2, 0, 0, 1, 8, "DD", code()),
        4: (0, 0, 0, 1, 0, 4, "D", code()),
    }
    columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]
    assert {k: tuple(r[c] for c in columns) for k, r in found.items()} == want
    assert conversations.repair_report(docs.limit(0)).count() == 0
