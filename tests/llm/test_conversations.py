"""The cheapest repair of conversations, against a search through all edits.  All messages are made up for the test."""

import hashlib
import random
import re

from barwright.llm import conversations

ROLES = {"s": "system", "u": "user", "a": "assistant"}


def cheapest(messages):
    """(cost, letters, roles) by trying every edit; messages are (initial, doomed, broken off)."""
    found = []

    def go(i, roles, cost, letters, inserted):
        if found and cost > found[0][0]:
            return
        if not re.fullmatch("(s|s?(ua)*u?)", roles):
            return
        if i == len(messages) and re.fullmatch("(s?(ua)+)?", roles):
            found[:] = [min([*found, (cost, letters, roles)])]
        if inserted < 3:
            for role in "ua":
                go(i, roles + role, cost + 2, letters + "I", inserted + 1)
        if i < len(messages):
            initial, doomed, broken = messages[i]
            go(i + 1, roles, cost + 3, letters + "D", 0)
            if not doomed:
                go(i + 1, roles + initial, cost + broken, letters + "K", 0)
                for role in "ua":
                    go(i + 1, roles + role, cost + 2 + broken, letters + "R", 0)

    go(0, "", 0, "", 0)
    return found[0]


def test_repairs_match_a_search_through_all_edits():
    rng = random.Random(3)
    for _ in range(400):
        messages = [(rng.choice("suuaax"), rng.random() < 0.2, False) for _ in range(rng.randrange(7))]
        messages = [(i, doomed, not doomed and rng.random() < 0.3) for i, doomed, _ in messages]
        repair, edits = conversations.Repair(), []
        for initial, doomed, broken in messages:
            edits += repair.add(initial, (initial, "", 0), doomed, broken)
        edits += repair.finish()
        got = repair.cost, "".join(e[0] for e in edits), "".join(e[1][0] for e in edits if e[1])
        assert got == cheapest(messages), messages


def test_edits_leave_memory_once_they_are_certain():
    repair, open_edits = conversations.Repair(), 0
    for i in range(5000):
        # Every tenth answer is missing.
        role = "a" if i % 2 and i % 10 != 9 else "u"
        open_edits += 1 - len([e for e in repair.add(role, (role, "", i), False, False) if e[0] != "I"])
        assert open_edits < 30


def test_audit_and_messages_of_odd_conversations(spark):
    rows = [
        (1, 0, "user", "Hi.", 0), (1, 2, "assistant", "Hello there", 0), (1, 2, "assistant", "Hello there", 0),
        (2, None, "user", "What? ", 0), (2, 1, None, "Yes.", 0), (2, 5, "assistant", None, 0),
        (None, 1, "system", "Be brief.", 0), (3, 1, "user", " \t", 0),
    ]
    # The last column clashes with a name that the result has.
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    everyone = spark.createDataFrame([(1,), (2,), (4,), (None,), (3,), (1,)], "conv_id long")
    found = {r["conv_id"]: tuple(r)[1:] for r in conversations.audit(table, everyone).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert found == {
        1: (1, 0, 1, 1, 1, 4, "KKD", digest("user:Hi.\nassistant:Hello there")),
        2: (3, 1, 0, 0, 2, 5, "KRD", digest("user:What? \nassistant:Yes.")),
        None: (0, 0, 0, 0, 0, 3, "D", digest("")),
        3: (0, 1, 0, 0, 0, 3, "D", digest("")),
        4: (0, 0, 0, 0, 0, 0, "", digest("")),
    }
    edits = [tuple(r) for r in conversations.repair(table).where("conv_id = 2").orderBy("step").collect()]
    assert edits == [(2, 0, "K", None, "user", "What? "), (2, 1, "R", 1, "assistant", "Yes."), (2, 2, "D", 5, None, "")]
    assert conversations.audit(table.limit(0)).collect() == [] == conversations.repair(table.limit(0)).collect()
