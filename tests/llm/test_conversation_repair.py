"""Conversation repair against a search through all edits. All turns are made up."""

import hashlib
import heapq
import itertools
import random
import re

from tillroll.llm.conversation_repair import cheapest_edits, conversation_digests, repair_conversations, repaired_turns

SCHEMA = "turn int, conv_id long, role string, text string, note string"


def searched_edits(codes):
    """Cheapest edits by best-first search over (turns used, roles so far), least letters first."""
    heap, seen = [(0, "", 0, "")], set()
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if at == len(codes) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit
        state = (at, len(roles) and roles[-1])
        if state in seen:
            continue
        seen.add(state)
        options = [("I", 3, r, at) for r in "ua"]
        if at < len(codes):
            code = codes[at]
            options.append(("D", 4, "", at + 1))
            if code != "x":
                more = 3 if code.isupper() else 0
                options.append(("K", more, code.lower(), at + 1))
                options += [("R", more + 3, r, at + 1) for r in "ua"]
        for edit, price, role, after in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(heap, (cost + price, audit + edit, after, roles + role))


def test_edits_equal_a_search_of_all():
    for size in range(5):
        for codes in map("".join, itertools.product("suaUox", repeat=size)):
            assert cheapest_edits(codes) == searched_edits(codes), codes
    rng = random.Random(3)
    for _ in range(300):
        codes = "".join(rng.choices("suaSUAox", k=rng.randrange(5, 30)))
        assert cheapest_edits(codes) == searched_edits(codes), codes
    cost, audit = cheapest_edits("ua" * 20_000 + "u")
    assert cost == 3 and audit.count("I") == 1


def test_turns_are_repaired_in_order(spark):
    rows = [
        (0, 1, "system", "Be kind."), (1, 1, "user", "Hello."), (2, 1, "user", "Are you there?"), (4, 1, "assistant", "Yes!"),
        (0, 2, "user", None), (1, 2, None, "Hm."), (None, 2, "user", "Hi."),
        (3, 3, "user", "Again."), (3, 3, "user", "Again."), (5, 3, "assistant", "cut off \n"),
        (0, 4, "assistant", " \t"),
        (0, None, "user", "Who am I."), (1, None, "assistant", "No idea."),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(5)
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_conversations(turns).collect()}
    assert found == {
        1: (1, 0, 0, 0, 1, 3, "KKIKK"),
        2: (0, 1, 0, 0, 2, 7, "KDR"),
        3: (1, 0, 1, 1, 1, 7, "KDK"),
        4: (0, 1, 0, 0, 0, 4, "D"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    repaired = repaired_turns(turns, repair_conversations(turns))
    kept = {}
    for r in sorted(repaired.collect(), key=lambda r: r["place"]):
        kept.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert kept == {
        1: ["system:Be kind.", "user:Hello.", "assistant:", "user:Are you there?", "assistant:Yes!"],
        2: ["user:Hi.", "assistant:Hm."],
        3: ["user:Again.", "assistant:cut off \n"],
        None: ["user:Who am I.", "assistant:No idea."],
    }
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    assert digests == {i: hashlib.sha256("\n".join(x).encode()).hexdigest() for i, x in kept.items()}
    assert repaired_turns(turns.where("false"), repair_conversations(turns.where("false"))).count() == 0
