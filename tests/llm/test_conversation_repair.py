"""Repair of conversations against an exhaustive search.  All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from panelspark.llm import conversation_repair
from panelspark.llm.conversation_repair import Conversation, Edit, repair_conversations


def cheapest(rows):
    """Cost, audit and text of the best repair, from all edits of bounded length."""
    seen, faults = set(), []
    for role, text in rows:
        blank = not re.search(r"[^\x20\x09-\x0D]", text)
        faults.append("gone" if blank or (role, text) in seen else "" if re.search(r"[.!?][\x20\x09-\x0D]*\Z", text) else "cut")
        seen.add((role, text))
    inserts = [[], ["user"], ["assistant"], ["user", "assistant"], ["assistant", "user"]]
    found = []
    for edits in itertools.product(*([("D",)] if f == "gone" else [("D",), ("K",), ("R", "user"), ("R", "assistant")] for f in faults)):
        for gaps in itertools.product(inserts, repeat=len(rows) + 1):
            cost, audit, out = 2 * sum(map(len, gaps)), "I" * len(gaps[0]), [(r, "") for r in gaps[0]]
            for (role, text), fault, edit, gap in zip(rows, faults, edits, gaps[1:]):
                cost += {"D": 3, "K": 0, "R": 2}[edit[0]] + (edit[0] != "D" and fault == "cut")
                out += [] if edit[0] == "D" else [(edit[1] if edit[0] == "R" else role, text)]
                audit += edit[0] + "I" * len(gap)
                out += [(r, "") for r in gap]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] for role, _ in out)):
                found.append((cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()))
    return min(found)


def test_repairs_equal_an_exhaustive_search():
    rng = random.Random(5)
    for _ in range(60):
        rows = [
            (rng.choice(["system", "user", "assistant", "user", "assistant", " "]), rng.choice(["Yes.", "No", " ", "Why? \n", "é!", "So."]))
            for _ in range(rng.randint(0, 3))
        ]
        conversation = Conversation()
        for turn, row in enumerate(rows):
            conversation.add(turn, *row)
        assert conversation.report()[5:] == cheapest(rows), rows


def grown(letters, known):
    """The audit of some letters, each beginning built once."""
    for i in range(1, len(letters) + 1):
        if letters[:i] not in known:
            known[letters[:i]] = Edit(known[letters[: i - 1]], letters[i - 1])
    return known[letters]


def test_audits_order_like_strings_also_when_hashes_collide(monkeypatch):
    rng = random.Random(6)
    for modulus in (conversation_repair._MODULUS, 3, 1):
        monkeypatch.setattr(conversation_repair, "_MODULUS", modulus)
        known = {"": Edit()}
        audits = ["DK" * rng.randint(0, 40) + "".join(rng.choices("DIKR", k=rng.randint(0, 9))) for _ in range(60)]
        for a, b in itertools.product(audits, repeat=2):
            assert (grown(a, known) < grown(b, known)) == (a < b)
        assert grown(audits[0], known).audit() == audits[0]


def test_faults_of_odd_conversations(spark):
    rows = [
        (1, 4, "user", "Hi."), (1, 7, "user", "Hi."), (1, None, "system", "Be kind."), (2, None, None, None),
        (3, 1, "user", "word " * 50_000), (3, 2, "assistant", "Yes."), (None, 1, "user", "Lost."), (4, 1, "assistant", ""),
    ]
    table = spark.createDataFrame([(*row, "kept") for row in rows], "conv_id long, turn long, role string, text string, audit string")
    found = {row["conv_id"]: tuple(row)[1:7] + (row["audit"],) for row in repair_conversations(table).collect()}
    assert found == {
        1: (2, 0, 1, 0, 1, 5, "KKDI"), 2: (0, 1, 0, 0, 0, 3, "D"), 3: (0, 0, 0, 1, 0, 1, "KK"),
        None: (0, 0, 0, 0, 0, 2, "KI"), 4: (0, 1, 0, 0, 0, 3, "D"),
    }
    assert repair_conversations(table.where("false")).count() == 0


def test_long_conversations_stay_in_order(spark):
    turns = spark.range(30_000).selectExpr("1L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    row = repair_conversations(turns).first()
    assert (row["cost"], row["audit"]) == (0, "K" * 30_000)
